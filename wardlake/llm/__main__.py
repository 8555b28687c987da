"""The command line: apply one operator to its table of a data folder and save the result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardlake.llm import queries
from wardlake.runtime.session import build_session

QUERIES = (
    queries.quality_verdicts,
    queries.predicted_languages,
    queries.toxicity_scores,
    queries.deduplicated_lines,
    queries.deduplicated_passages,
    queries.shingle_components,
    queries.fingerprint_groups,
    queries.mixed_sources,
    queries.packed_pieces,
    queries.archived_tokens,
    queries.license_labels,
    queries.conversation_prefixes,
    queries.whitened_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, reusing the active SparkSession if there is one."""
    parser = argparse.ArgumentParser(prog="wardlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="a data folder"
        )
        subparser.add_argument(
            "--save", required=True, help="a new folder for the result"
        )
        if "output" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--output", required=True, help="a new folder for what it writes"
            )
        subparser.set_defaults(query=query)
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    save_path = options.pop("save")
    query(SparkSession.getActiveSession() or build_session(), **options).write.parquet(
        save_path
    )


if __name__ == "__main__":
    main()
