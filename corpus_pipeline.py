"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the input columns, regardless of their names, and return empty output for empty input.
The first four deduplicate by doc_id, keeping the row with the maximum text value, and drop rows
with a null id. No stage truncates long texts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    regexp_count,
    size,
    struct,
    when,
)

from wardlake.llm.corpus import (
    WORD_PATTERN,
    join_documents,
    deduplicate_by_id,
    freeing_shuffles,
)
from wardlake.llm.jaccard_join import similar_groups
from wardlake.llm.line_dedup import remove_repeated_lines
from wardlake.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from wardlake.llm.packing import pack_documents
from wardlake.llm.quality import MIN_WORDS, judge_quality
from wardlake.llm.queries import read_documents
from wardlake.llm.tokens import Vocabulary
from wardlake.runtime import files
from wardlake.runtime.scratch import write_scratch_folder, scratch_scope


def _filter_documents(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    return join_documents(deduplicate_by_id(docs), selected_docs, "left_semi").select(
        "row.*"
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    A text is never rejected just for being long.
    """
    return _filter_documents(docs, judge_quality(docs).filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, recompute ``n_chars``, and drop documents that become too short.

    A document is dropped if it loses lines and has fewer than ``MIN_WORDS`` words left. Documents
    that lose no lines pass through unchanged, even if null or empty. For each duplicate line, the
    first occurrence in the lowest doc_id is kept. Very long lines are compared like any other.
    """
    cleaned = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("given"))
    )
    is_changed = size("removed_lines") > 0
    updated_row = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    has_min_words = regexp_count("text", lit(WORD_PATTERN)) >= MIN_WORDS
    output_rows = when(~is_changed, array("given")).when(
        has_min_words, array(updated_row)
    )
    return cleaned.select(inline(output_rows))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest doc_id in each near-duplicate cluster.

    Null texts and texts with no words are always kept. All shingles are used, even for long texts.
    """
    return _filter_documents(
        docs, similar_groups(docs).filter(col("doc_id") == col("component_id"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights 1, 2, 3, emitting each document 0-3 times with its original id.

    A null source is treated as its own source. A null or empty text is emitted once, unless its
    source contains no words at all. Long texts are included in full or not at all.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return each chunk with its token ids and position.

    A null or empty text yields one chunk containing only the end-of-text token. Long texts are
    split into sequence-length chunks. Rows with a null id are also packed.
    """
    return pack_documents(docs, Vocabulary(spark))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet.

    If ``output`` is set, each result is persisted there under its stage name and becomes visible
    only once complete. Existing results are reused as is, so an interrupted run resumes after its
    last completed stage, and each corpus needs its own output directory.
    """
    output_dir = output or write_scratch_folder(
        spark, partial(files.make_folder, spark)
    )
    docs = read_documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        if not files.exists(spark, f"{output_dir}/{stage_name}"):
            with scratch_scope(spark), files.publish(
                spark, output_dir, stage_name
            ) as staging:
                result = stage_fn(spark, docs, sf_dir)
                with freeing_shuffles(spark):
                    result.write.parquet(staging.path)
        docs = spark.read.parquet(f"{output_dir}/{stage_name}")
    return docs
