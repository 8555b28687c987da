"""Idempotent batch output, published as one folder per batch so that retries are no-ops."""

from collections.abc import Callable, Container, Iterable
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit

from wardlake.runtime import files
from wardlake.runtime.session import empty_dataframe

_BATCH_PREFIX = "batch="
_SHARD_PREFIX = "shard="
_COMPLETE_MARKER = "_whole"


def get_batch_folder(path: str, batch_id: int) -> str:
    """Return a batch's output folder under ``path``."""
    return f"{path}/{_BATCH_PREFIX}{batch_id}"


def list_batch_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Return all batch folders under ``path``, keyed by batch id in ascending order."""
    return files.list_numbered_folders(spark, path, _BATCH_PREFIX)


def write_once(
    spark: SparkSession, path: str, batch_id: int, write: Callable[[str], object]
) -> files.ManagedFolder | None:
    """Create ``<path>/batch=<id>`` with ``write`` and return it, or ``None`` if it already exists."""
    if files.exists(spark, get_batch_folder(path, batch_id)):
        return None
    with files.publish(spark, path, f"{_BATCH_PREFIX}{batch_id}") as staging:
        write(staging.path)
    return staging


class ShardedTable:
    """A copy-on-write table that is updated batch by batch.

    Rows are sharded by an integer expression, such as their day. A batch rewrites only the
    affected shards, as ``batch=<id>/shard=<n>``, and the table consists of the latest version of
    each shard. Batches written by this instance are deleted once they have been superseded for a
    full batch; batches from earlier runs are never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        shard_expr: Column | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._shard = lit(0) if shard_expr is None else shard_expr
        self._packed_by = [] if shard_expr is None else ["shard"]
        self._own_batches: list[files.ManagedFolder] = []

    def _batches(self, before: int | None) -> list[str]:
        """Return the batch folders in order, starting from the latest full snapshot."""
        folders = list_batch_folders(self._spark, self._path)
        batches = []
        for folder in (
            folders[n] for n in reversed(folders) if before is None or n < before
        ):
            batches.append(folder)
            if files.exists(self._spark, f"{folder}/{_COMPLETE_MARKER}"):
                break
        return batches[::-1]

    def _shard_folders(self, before: int | None) -> dict[int, str]:
        latest_folders: dict[int, str] = {}
        for folder in self._batches(before):
            latest_folders |= files.list_numbered_folders(
                self._spark, folder, _SHARD_PREFIX
            )
        return latest_folders

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if paths := list(folders):
            return self._spark.read.schema(self._schema).parquet(*paths)
        return empty_dataframe(self._spark, self._schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were prior to batch ``before``."""
        return self._scan(self._shard_folders(before).values())

    def shards_of(self, changes_df: DataFrame) -> set[int]:
        """Return the existing shards that the keys in ``changes_df`` map to."""
        existing_shards = list(self._shard_folders(None))
        if not existing_shards:
            return set()
        affected_df = changes_df.filter(self._shard.isin(existing_shards)).agg(
            collect_set(self._shard)
        )
        return set(affected_df.first()[0])

    def revise(
        self,
        batch_id: int,
        update: Callable[[DataFrame], DataFrame],
        shards: Container[int] | None = None,
        pack_by: str | None = None,
    ) -> None:
        """Apply ``update`` to the rows of ``shards``, or to all rows, and overwrite them with the result.

        The updated rows must belong to those shards or to new ones. Each batch is applied only once.
        If all rows belong to one shard, ``pack_by`` names a column to distribute them across files.
        """
        folders = self._shard_folders(batch_id)
        replaced = {
            n: folder for n, folder in folders.items() if shards is None or n in shards
        }

        def write_shards(path: str) -> None:
            current_df = self._scan(replaced.values())
            updated_df = update(current_df).select(
                *current_df.columns, self._shard.alias("shard")
            )
            rebalanced_df = updated_df.hint(
                "rebalance", *([pack_by] if pack_by else self._packed_by)
            )
            rebalanced_df.write.parquet(path, partitionBy="shard")
            # A shard that is now empty must still supersede its previous version.
            for name in (
                [_COMPLETE_MARKER]
                if shards is None
                else (f"{_SHARD_PREFIX}{n}" for n in replaced)
            ):
                files.make_folder(self._spark, f"{path}/{name}")

        if new_batch := write_once(self._spark, self._path, batch_id, write_shards):
            referenced_batches = map(dirname, folders.values())
            self._remove_own_batches(
                keep={*self._batches(batch_id)[:1], *referenced_batches}
            )
            self._own_batches.append(new_batch)

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows`` as of this batch."""
        self.revise(batch_id, lambda _: rows)

    def _remove_own_batches(self, keep: Container[str]) -> None:
        for batch in self._own_batches:
            if batch.path not in keep:
                batch.remove()
        self._own_batches = [batch for batch in self._own_batches if batch.path in keep]
