"""Insert-only Parquet tables with a unique key. Each table supports one writer at a time."""

import secrets
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, xxhash64

from wardlake.operators.keys import unseen
from wardlake.runtime import files
from wardlake.runtime.scratch import materialize
from wardlake.runtime.session import column_types, empty_dataframe
from wardlake.runtime.sizes import can_broadcast
from wardlake.sinks.key_index import KeyIndex

_GENERATION_PREFIX = "generation-"


class CopyMismatchError(RuntimeError):
    """Raised when a rewritten table's rows do not match the original's."""


def checksums_match(old_df: DataFrame, new_df: DataFrame) -> bool:
    """Compare two DataFrames by row count and sum of row hashes, without shuffling their rows."""
    row_hash = xxhash64(*old_df.columns, *map(isnull, old_df.columns)).cast(
        "decimal(20,0)"
    )
    signed_hashes_df = old_df.select(lit(1), row_hash).union(
        new_df.select(lit(-1), -row_hash)
    )
    return not any(signed_hashes_df.toDF("rows", "hashes").groupBy().sum().first())


class Table:
    """A table stored in ``<path>/generation-<n>``, where the highest generation is current.

    Appends add files to the current generation. A rewrite publishes the next generation with a
    single rename and retains the older ones for readers that are still using them.
    """

    _write_options: Mapping[str, int] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._key = list(key)
        self._partition_by = list(partition_by)
        self._order = [*partition_by, *key]

    def _generations(self) -> dict[int, str]:
        return files.list_numbered_folders(self.spark, self.path, _GENERATION_PREFIX)

    def _current(self) -> str:
        return f"{self.path}/{_GENERATION_PREFIX}{max(self._generations(), default=0)}"

    def _scan(self, *folders: str, **options: str) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self._schema)
        return self.spark.read.schema(self._schema).options(**options).parquet(*folders)

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, filling missing columns with nulls."""
        return rows.selectExpr(
            *(
                f"CAST({name if name in rows.columns else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in column_types(self._schema).items()
            )
        )

    def _packed(self, rows: DataFrame) -> DataFrame:
        """Rebalance and sort rows to produce few files per partition; Spark splits large partitions."""
        rebalanced_df = self._conform(rows).hint("rebalance", *self._partition_by)
        return rebalanced_df.sortWithinPartitions(*self._order)

    def _write(self, rows: DataFrame, folder: str) -> None:
        # With the default attempt id, this write would also commit files left by a killed write.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        writer = rows.write.options(**attempt_options, **self._write_options)
        writer.parquet(folder, "append", self._partition_by)

    def _add(self, rows: DataFrame) -> None:
        self._write(rows, self._current())

    def _check_copy(self, original_df: DataFrame, folder: str) -> None:
        if not checksums_match(self._conform(original_df), self._scan(folder)):
            raise CopyMismatchError(f"{self.path} changed while it was being compacted")

    def _fill(
        self, generation: str, read_rows: Callable[[], DataFrame], is_checked: bool
    ) -> None:
        """Write compacted rows. Verification rereads the source, so it also detects concurrent writes."""
        self._write(self._packed(read_rows()), generation)
        if is_checked:
            self._check_copy(read_rows(), generation)

    def _next_generation(self) -> AbstractContextManager[files.ManagedFolder]:
        next_number = max(self._generations(), default=-1) + 1
        return files.publish(
            self.spark, self.path, f"{_GENERATION_PREFIX}{next_number}"
        )

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(self._generations())

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist."""
        return self._scan(*list(self._generations().values())[-1:])

    def unseen(self, rows: DataFrame, batch_df: DataFrame | None = None) -> DataFrame:
        """Return the rows whose key is not in the table.

        ``rows`` must be unique by key and, if ``batch_df`` is given, derived from it.
        """
        return unseen(rows, self.read(), self._key, batch_df) if self.exists() else rows

    def append(self, rows: DataFrame) -> None:
        """Append rows that are known to be new, creating the table if it does not exist."""
        self._add(self._packed(rows))

    def append_new(self, rows: DataFrame, batch_df: DataFrame | None = None) -> None:
        """Append only the :meth:`unseen` rows. Idempotent, even after an interrupted call."""
        self.append(self.unseen(rows, batch_df))

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``."""
        with self._next_generation() as staging:
            self._fill(staging.path, lambda: rows, is_checked=False)

    def compact(self) -> None:
        """Compact the table into few files sorted by key, verifying the output before publishing it."""
        with self._next_generation() as staging:
            self._fill(staging.path, self.read, is_checked=True)

    def superseded(self) -> list[str]:
        """List the older generations, which the owner may delete once no reader is using them."""
        return list(self._generations().values())[:-1]


class IndexedTable(Table):
    """A table that looks up keys in a :class:`KeyIndex` to avoid listing or reading its data files.

    The index is built once the keys are too large to broadcast. Jobs that append continuously should
    set ``keeps_index``, because their many small files slow down lookups well before that point.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, key, partition_by)
        self.keeps_index = False
        self._indexed = list(key)
        self._indexes: dict[str, KeyIndex] = {}

    def ever_stored(self) -> DataFrame:
        """Return all rows that new keys are deduplicated against."""
        return self.read()

    def _last_row_id(self) -> int:
        return 0

    def _current_index(self) -> KeyIndex:
        path = f"{self._current()}/_keys"
        new_index = KeyIndex(
            self.spark, path, self._indexed, self.ever_stored, self._last_row_id
        )
        return self._indexes.setdefault(path, new_index)

    def _index(self) -> KeyIndex | None:
        """Return the current generation's index, or ``None`` if the table does not need one yet."""
        if not self.exists():
            return None
        index = self._current_index()
        if self.keeps_index or index.exists():
            return index
        return None if can_broadcast(self.ever_stored().select(self._key)) else index

    def known(self) -> DataFrame:
        """Return the keys of all rows ever stored. Only the table's writer may call this."""
        index = self._index()
        return index.keys() if index else self.ever_stored().select(self._indexed)

    def unseen(self, rows: DataFrame, batch_df: DataFrame | None = None) -> DataFrame:
        """Return the rows whose key has never been stored.

        ``rows`` must be unique by key and, if ``batch_df`` is given, derived from it.
        """
        return (
            unseen(rows, self.known(), self._key, batch_df) if self.exists() else rows
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows that are known to be new, creating the table if it does not exist."""
        if not (index := self._index()):
            super().append(rows)
        elif not (rows := materialize(self._conform(rows))).isEmpty():
            with index.adding(rows, self._last_row_id()):
                super().append(rows)

    def superseded(self) -> list[str]:
        """List the older generations and the superseded index runs."""
        return super().superseded() + self._current_index().superseded()
