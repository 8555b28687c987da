"""Text reports and logs. Each is a folder of part files that the executors write in parallel."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, when

from wardlake.runtime import files
from wardlake.runtime.session import get_shuffle_partitions
from wardlake.sinks.mounted_logs import write_mounted_logs

_VERSION_PREFIX = "version-"
_LINES_PER_FILE = 5_000_000
# RFC 4180. Spark's defaults would escape quotes with a backslash and trim every value.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _safe_folder_name(source: Column) -> Column:
    """Return the source as a folder name, falling back to its hash if it is not a safe file name."""
    is_safe = source.rlike(r"\A[0-9A-Za-z.]{1,64}\z")
    return when(is_safe, source).otherwise(concat(lit("sha256-"), sha2(source, 256)))


def sort_log_lines(lines: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort lines by source and ``order``, spreading skewed sources across tasks.

    The partition count is fixed because much of the cost of writing logs comes from opening files,
    which Spark's size-based partition coalescing does not account for.
    """
    partitioned_df = lines.repartitionByRange(
        get_shuffle_partitions(lines.sparkSession), "src_ip", *order
    )
    return partitioned_df.sortWithinPartitions("src_ip", *order)


def write_sorted_logs(sorted_df: DataFrame, order: Sequence[str], path: str) -> None:
    """Write lines sorted by :func:`sort_log_lines` to ``src_ip=<source>`` folders under a new path.

    Reading a source's part files in name order yields its ``log_line`` values sorted by ``order``.
    """
    logs_df = (
        sorted_df.withColumn("src_ip", _safe_folder_name(col("src_ip")))
        .sortWithinPartitions("src_ip", *order)
        .select("src_ip", "log_line")
    )
    if local_path := files.mounted_path(sorted_df.sparkSession, path):
        write_mounted_logs(logs_df, local_path)
    else:
        logs_df.write.option("maxRecordsPerFile", _LINES_PER_FILE).partitionBy(
            "src_ip"
        ).text(path)


def write_source_logs(lines: DataFrame, order: Sequence[str], path: str) -> None:
    """Sort lines and write them with :func:`write_sorted_logs`."""
    write_sorted_logs(sort_log_lines(lines, order), order, path)


class ReportFolder:
    """An output folder in which ``<name>`` is always the latest complete report of that name.

    A new report replaces the previous one only once it is fully written. The previous version moves
    to ``_replaced/<name>``, which provides an audit trail of firewall exports and allows rollback.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a staging path for a report, and publish it as ``name`` if the block succeeds."""
        with files.publish(self.spark, self.path, name) as staging:
            yield staging.path
            current_path = f"{self.path}/{name}"
            archive_path = f"{self.path}/_replaced/{name}"
            if files.exists(self.spark, current_path):
                version = (
                    max(
                        files.list_numbered_folders(
                            self.spark, archive_path, _VERSION_PREFIX
                        ),
                        default=0,
                    )
                    + 1
                )
                files.rename(
                    self.spark,
                    current_path,
                    f"{archive_path}/{_VERSION_PREFIX}{version}",
                )

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report with ``df`` as CSV, with a header and quoting, and return ``df``."""
        with self.replacing(name) as path:
            df.write.options(**_LOSSLESS_CSV_OPTIONS).csv(path)
        return df

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report with ``df`` as Parquet, and return the data read back from it."""
        with self.replacing(name) as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def write(self, name: str, df: DataFrame, column: str) -> DataFrame:
        """Overwrite a report with one column of ``df`` as text, and return ``df``."""
        with self.replacing(name) as path:
            df.select(column).write.text(path)
        return df
