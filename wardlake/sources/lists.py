"""Readers for manually maintained text files with one entry per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlake.functions.addresses import parse_network
from wardlake.functions.columns import once
from wardlake.functions.text import strip

DEFAULT_DESCRIPTION = "trusted"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder of them such as an exported blocklist, as ``line_text``."""
    return spark.read.text(path, lineSep="\n").toDF("line_text")


def _distinct_entries(lines: DataFrame, output_col: str) -> DataFrame:
    return (
        lines.select(strip("line_text").alias(output_col))
        .filter(col(output_col) != "")
        .distinct()
    )


def parse_address_list(lines: DataFrame) -> DataFrame:
    """Return the distinct non-empty stripped lines as ``ip``, without validating them."""
    return _distinct_entries(lines, "ip")


def parse_allowlist(
    lines: DataFrame, description: str = DEFAULT_DESCRIPTION
) -> DataFrame:
    """Return each distinct entry with an ``is_usable`` flag and, if valid, its parsed network."""
    network = col("network")
    return (
        _distinct_entries(lines, "entry")
        .withColumn("network", once(parse_network("entry")))
        .select(
            "entry",
            lit(description).alias("description"),
            network.isNotNull().alias("is_usable"),
            "network.*",
        )
    )


def filter_usable_entries(entries: DataFrame) -> DataFrame:
    """Keep the allowlist entries that are valid IP addresses or networks; ignore the rest."""
    return entries.filter("is_usable").drop("is_usable")
