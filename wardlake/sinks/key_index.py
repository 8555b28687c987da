"""A narrow, sorted index of a large table's keys, so that a batch can look up just its own keys.

Each append writes a sorted *run* of keys and merges earlier runs into it, like carries in a binary
counter: run n covers appends ``(n & (n - 1)) + 1`` through n. This keeps the number of runs to read
small, and each key is rewritten O(log n) times. Run 0 holds the keys that predate the first append.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardlake.runtime import files

_RUN_PREFIX = "run-"
_PENDING_PREFIX = "pending-"
_LAST_ROW_ID_PREFIX = "up-to-row-"


def _active_run_numbers(latest_run: int) -> list[int]:
    return (
        [latest_run, *_active_run_numbers(latest_run & latest_run - 1)]
        if latest_run
        else [0]
    )


class KeyIndex:
    """An index on a table's ``columns``, stored at ``path`` and sorted by the first column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str],
        read_stored_rows: Callable[[], DataFrame],
        get_last_row_id: Callable[[], int],
    ) -> None:
        self._spark = spark
        self._path = path
        self._columns = columns
        self._stored = read_stored_rows
        self._last_stored_id = get_last_row_id
        self._own_runs: dict[int, files.ManagedFolder] = {}

    def _content(self, run_name: str) -> tuple[int, str]:
        """Return the last row id that a run covers and the folder containing its keys."""
        run_path = f"{self._path}/{run_name}"
        return files.list_numbered_folders(
            self._spark, run_path, _LAST_ROW_ID_PREFIX
        ).popitem()

    def _scan(self, runs: list[int]) -> DataFrame:
        return self._spark.read.parquet(
            *(self._content(f"{_RUN_PREFIX}{run}")[1] for run in runs)
        )

    def _write(
        self, prefix: str, run: int, rows: DataFrame, last_row_id: int
    ) -> files.ManagedFolder:
        keys_df = rows.select(*self._columns)
        if run and (
            runs_to_merge := sorted(
                set(_active_run_numbers(run - 1)) - set(_active_run_numbers(run))
            )
        ):
            keys_df = keys_df.union(self._scan(runs_to_merge))
        with files.publish(self._spark, self._path, f"{prefix}{run}") as staging:
            keys_df.orderBy(keys_df[0]).write.parquet(
                f"{staging.path}/{_LAST_ROW_ID_PREFIX}{last_row_id}"
            )
        return staging

    def _newest_run(self) -> int:
        """Return the latest run number, building the index or recovering an interrupted append first."""
        latest_run = max(
            files.list_numbered_folders(self._spark, self._path, _RUN_PREFIX),
            default=None,
        )
        if latest_run is None:
            self._write(_RUN_PREFIX, 0, self._stored(), self._last_stored_id())
            return 0
        pending_name = f"{_PENDING_PREFIX}{latest_run + 1}"
        if not files.exists(self._spark, f"{self._path}/{pending_name}"):
            return latest_run
        unindexed_df = (
            self._stored()
            .select(*self._columns)
            .subtract(self._scan(_active_run_numbers(latest_run)))
        )
        self._write(
            _RUN_PREFIX, latest_run + 1, unindexed_df, self._content(pending_name)[0]
        )
        return latest_run + 1

    def exists(self) -> bool:
        """Return whether the index has been built. Once it has, every append must update it."""
        return files.exists(self._spark, f"{self._path}/{_RUN_PREFIX}0")

    def keys(self) -> DataFrame:
        """Return the indexed columns of every stored row."""
        return self._scan(_active_run_numbers(self._newest_run()))

    def last_row_id(self) -> int:
        """Return the highest row id assigned so far."""
        return self._content(f"{_RUN_PREFIX}{self._newest_run()}")[0]

    def superseded(self) -> list[str]:
        """List the runs that have been merged into later ones, which the owner may delete."""
        runs = files.list_numbered_folders(self._spark, self._path, _RUN_PREFIX)
        return [
            runs[run] for run in runs.keys() - _active_run_numbers(max(runs, default=0))
        ]

    @contextmanager
    def adding(self, rows: DataFrame, last_row_id: int) -> Iterator[None]:
        """Stage the rows' keys and commit them if the block succeeds. The block must write the rows."""
        run = self._newest_run() + 1
        pending_folder = self._write(_PENDING_PREFIX, run, rows, last_row_id)
        yield
        pending_folder.move_to(f"{self._path}/{_RUN_PREFIX}{run}")
        # Retain the runs just merged for one more append, as readers may still be using them.
        for stale_run in self._own_runs.keys() - _active_run_numbers(run - 1):
            self._own_runs.pop(stale_run).remove()
        self._own_runs[run] = pending_folder
