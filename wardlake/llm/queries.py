"""Queries that run each operator on its table in a data directory, hashing long outputs.

The DuckDB queries in ``sql/`` are reference implementations of the results expressible in SQL.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    crc32,
    regexp_replace,
    sha2,
    size,
    trim,
)

from wardlake.llm.conversation_trie import build_trie
from wardlake.llm.fingerprints import fingerprint_documents, near_groups
from wardlake.llm.jaccard_join import similar_groups
from wardlake.llm.language_id import fit_language_model, identify_languages
from wardlake.llm.licenses import scan_licenses
from wardlake.llm.line_dedup import remove_repeated_lines
from wardlake.llm.mixing import assign_cyclic_weights, plan_mix
from wardlake.llm.packing import pack_documents
from wardlake.llm.quality import judge_quality
from wardlake.llm.substring_dedup import remove_repeated_passages
from wardlake.llm.token_archive import read_archive, write_archive
from wardlake.llm.tokens import Vocabulary
from wardlake.llm.toxicity import fit_toxicity_model, score_toxicity
from wardlake.llm.whitening import fit_whitening, whiten
from wardlake.runtime.scratch import resolve_output_folder


def load_duckdb_sql(name: str) -> str:
    """Load a query from ``sql/``. The query expects a view named ``documents``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data directory."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _is_held_out(folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds == fold).alias("held_out")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduped_df = remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.withColumn("n_removed", size("removed_lines"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=3, fold=1)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    predicted = col("nearest").alias("lang_pred")
    return predictions_df.select("doc_id", held_out, predicted, "score", "rejected")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and list its toxic sentences, holding out a fifth of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=5, fold=0)
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = score_toxicity(
        docs, fit_toxicity_model(docs, labels_df.filter(~held_out))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out, "score", predicted, "offending")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result and the main metrics behind it."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = judge_quality(read_documents(spark, data_dir))
    return quality_df.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each piece."""
    pieces_df = pack_documents(read_documents(spark, data_dir), Vocabulary(spark))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at Jaccard threshold 0.75 on five-word shingles."""
    return similar_groups(read_documents(spark, data_dir))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and find connected components at Hamming distance <= 3."""
    return near_groups(fingerprint_documents(read_documents(spark, data_dir)))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix the size of the corpus, with source weights cycling through 1, 2 and 3."""
    docs = read_documents(spark, data_dir)
    plan_df = plan_mix(docs, assign_cyclic_weights(docs))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document and hash the remaining text."""
    deduped_df = remove_repeated_passages(read_documents(spark, data_dir))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def archived_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all token ids to a compressed archive, read it back and summarize each document."""
    archive_path = resolve_output_folder(spark, output)
    write_archive(read_documents(spark, data_dir), Vocabulary(spark), archive_path)
    checksum = crc32("ids").alias("ids_crc32")
    return read_archive(spark, archive_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions and count three common phrases."""

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.first_word").alias("first_word"),
        array_max("phrases.first_word").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "labels")).alias("labels"),
        "score",
        "terms",
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the conversation prefix trie, with the savings from each shared prefix."""
    return build_trie(spark.read.parquet(f"{data_dir}/conversations.parquet")).nodes


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each embedding's PCA-whitened coordinates, using all principal components."""
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return whiten(embeddings_df, fit_whitening(embeddings_df))
