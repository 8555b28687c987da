"""Shared helpers for preparing the document table and staging intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps
from typing import Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    struct,
    to_json,
)

from wardlake.functions.columns import ColumnOrName
from wardlake.operators.keys import first_per_key
from wardlake.runtime.scratch import materialize, scratch_scope

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Options = ParamSpec("Options")


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Return the input as a non-null, valid UTF-8 column aliased to ``text``."""
    return coalesce(make_valid_utf8(text), lit("")).alias("text")


def select_texts(docs: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Select only ``doc_id``, the full sanitized ``text`` and the given extra columns."""
    return docs.select(col("doc_id").cast("bigint"), sanitize_text(), *extra_cols)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per doc_id, for operators whose output references documents by id.

    Among duplicates, the row whose text sorts last is kept. Rows with a null id cannot be
    referenced and are dropped. If the ids are already unique, only the id column is shuffled.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return valid_docs
    rows = valid_docs.select("doc_id", "text", struct("*").alias("row"))
    return first_per_key(rows, ["doc_id"], [desc("text"), to_json("row")]).select(
        "row.*"
    )


def join_texts(
    texts: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join texts to one row of attributes per doc_id; a shuffle hash join avoids sorting texts."""
    return texts.join(attributes.hint("shuffle_hash"), "doc_id", how)


def join_documents(
    docs: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join attributes to documents on doc_id, nesting the original columns in a ``row`` struct."""
    return join_texts(docs.select("doc_id", struct("*").alias("row")), attributes, how)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable cleanup of upstream shuffle files after each write within the context."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize rows to a shared scratch table and clean up the upstream shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows)


def staged(
    compute: Callable[Concatenate[DataFrame, Options], DataFrame],
) -> Callable[Concatenate[DataFrame, Options], DataFrame]:
    """Decorate a function to :func:`stage` its result and drop its intermediate scratch tables."""

    @wraps(compute)
    def wrapper(
        rows: DataFrame, *args: Options.args, **kwargs: Options.kwargs
    ) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope(rows.sparkSession):
            return caller_context.run(stage, compute(rows, *args, **kwargs))

    return wrapper
