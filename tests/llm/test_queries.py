"""Test queries on the sample tables against equivalent SQL where possible, otherwise against labels."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from tests.llm.corpora import create_documents_df
from tests.support.tables import assert_rows_equal, to_tuples
from wardlake.llm import queries
from wardlake.llm.__main__ import main
from wardlake.llm.toxicity import fit_toxicity_model, score_toxicity


def join_sample_table(df, sample_dir, table_name):
    return df.join(
        df.sparkSession.read.parquet(f"{sample_dir}/{table_name}.parquet"), "doc_id"
    )


def fraction_matching(df, condition):
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    "query", [queries.shingle_components, queries.deduplicated_passages]
)
def test_query_matches_duckdb_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            queries.load_duckdb_sql(query.__name__)
        ).to_arrow_table()
    result = query(spark, sample_dir)
    assert result.columns == expected.column_names
    assert_rows_equal(result, to_tuples(expected))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions_df = join_sample_table(
        queries.predicted_languages(spark, sample_dir), sample_dir, "documents"
    )
    assert (
        fraction_matching(
            predictions_df.filter("held_out"), "lang_pred = lang AND NOT rejected"
        )
        > 0.98
    )


def test_detects_held_out_toxic_documents_from_forty_examples(spark, sample_dir):
    predictions_df = join_sample_table(
        queries.toxicity_scores(spark, sample_dir), sample_dir, "labels"
    )
    assert (
        fraction_matching(
            predictions_df.filter("held_out AND toxic = 1"), "predicted = 1"
        )
        >= 0.6
    )
    assert (
        fraction_matching(
            predictions_df.filter("held_out AND toxic = 0"), "predicted = 0"
        )
        >= 0.97
    )


def test_concatenated_non_toxic_documents_are_not_flagged(spark, sample_dir):
    larger_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs = queries.read_documents(spark, larger_dir)
    labelled_df = join_sample_table(docs, larger_dir, "labels")
    holdout_filter = "crc32(string(doc_id)) % 5 = 0"
    model = fit_toxicity_model(docs, labelled_df.filter(f"NOT {holdout_filter}"))
    scored_rows = (
        score_toxicity(labelled_df.filter(holdout_filter), model)
        .join(labelled_df, "doc_id")
        .collect()
    )
    toxic_rows = [row for row in scored_rows if row.toxic]
    non_toxic_texts = [
        row.text for row in scored_rows if not row.toxic and row.score < 0.5
    ]
    assert sum(row.score >= 0.5 for row in toxic_rows) > 0.89 * len(toxic_rows)
    assert len(non_toxic_texts) > 0.997 * (len(scored_rows) - len(toxic_rows))

    long_text = "\n".join(non_toxic_texts) + "\n"
    _, least_toxic_span = min(
        (span.score, span.text) for row in toxic_rows for span in row.offending
    )
    texts = {
        1: long_text,
        2: long_text * 3,
        3: f"{long_text}{least_toxic_span}\n{long_text}",
    }
    result = score_toxicity(create_documents_df(spark, texts), model)
    assert_rows_equal(
        result.selectExpr("doc_id", "score >= 0.5", "offending.start"),
        [(1, False, ()), (2, False, ()), (3, True, (len(long_text),))],
    )


def test_quality_predictions_match_unseen_labels(spark, sample_dir):
    predictions_df = queries.quality_verdicts(spark, sample_dir).drop("quality")
    labelled_df = join_sample_table(predictions_df, sample_dir, "labels").filter(
        "NOT base_failed"
    )
    assert fraction_matching(labelled_df.filter("quality = 1"), "kept") > 0.99
    assert fraction_matching(labelled_df.filter("quality = 0"), "kept") < 0.1


def test_archive_and_packed_pieces_contain_same_tokens(spark, sample_dir, tmp_path):
    common_args = ["--data", sample_dir, "--save"]
    main(
        [
            "archived_tokens",
            *common_args,
            f"{tmp_path}/read",
            "--output",
            f"{tmp_path}/archive",
        ]
    )
    main(["packed_pieces", *common_args, f"{tmp_path}/pieces"])
    archive_df, pieces_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("read", "pieces")
    )
    assert_rows_equal(
        pieces_df.groupBy("doc_id").sum("length"),
        to_tuples(archive_df.select("doc_id", "n_tokens")),
    )
    unsplit_df = archive_df.filter("n_tokens <= 1024").select("doc_id", "ids_crc32")
    assert unsplit_df.subtract(pieces_df.select(unsplit_df.columns)).isEmpty()
    archive_bytes = sum(
        part.stat().st_size for part in tmp_path.glob("archive/blocks/part-*")
    )
    assert 8 * archive_bytes < 10 * archive_df.groupBy().sum("n_tokens").first()[0]


def test_cli_runs_conversation_and_embedding_queries(spark, sample_dir, tmp_path):
    for query in ("conversation_prefixes", "whitened_embeddings"):
        main([query, "--data", sample_dir, "--save", f"{tmp_path}/{query}"])
    turns = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    nodes = spark.read.parquet(f"{tmp_path}/conversation_prefixes").filter("depth > 0")
    assert_rows_equal(nodes.agg(F.sum("n_convs")), [(turns.count(),)])
    whitened = spark.read.parquet(f"{tmp_path}/whitened_embeddings")
    assert_rows_equal(
        whitened.selectExpr("var_pop(whitened[0])", "avg(whitened[63])"), [(1.0, 0.0)]
    )
