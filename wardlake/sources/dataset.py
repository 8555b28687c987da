"""Read access to a dataset folder containing feeds, stored events, IP lists and lookups."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlake import schemas
from wardlake.operators.time_range import ALL_TIME, TimeRange
from wardlake.runtime import files
from wardlake.runtime.scratch import write_scratch_folder
from wardlake.sinks.events import EventTable
from wardlake.sinks.store import History, Store
from wardlake.sources import lists
from wardlake.sources.landing import Landing
from wardlake.sources.lookups import Lookups

_EVENT_TABLE_SCHEMAS = dict(
    zip(History._fields, (schemas.ATTACKS, schemas.REQUESTS, schemas.CREDENTIALS))
)


class Dataset:
    """Reads each table from ``<folder>/<name>.parquet``, which may be a file or a directory.

    The event tables in ``store`` (by default, the store in the same folder) supersede the
    ``stored_*`` tables they were seeded from. An event table found in neither place is empty.
    """

    def __init__(
        self, spark: SparkSession, folder: str, store: Store | None = None
    ) -> None:
        if not files.exists(spark, folder):
            raise FileNotFoundError(folder)
        self._spark = spark
        self._folder = folder
        self._store = store or Store(spark, folder)

    def _holds(self, file_name: str) -> bool:
        return files.exists(self._spark, f"{self._folder}/{file_name}")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}.parquet")

    def _stored(
        self, name: str, read_table: Callable[[EventTable], DataFrame]
    ) -> DataFrame:
        table = self._store.tables()[name]
        if not self._holds(f"stored_{name}.parquet") or table.has_history():
            return read_table(table)
        history = self._read(f"stored_{name}", _EVENT_TABLE_SCHEMAS[name])
        if not table.exists():
            return history
        if not history.isEmpty():
            raise ValueError(
                f"{table.path} was not started from stored_{name}, so neither is whole"
            )
        return read_table(table)

    def _live(self, name: str, time_range: TimeRange) -> DataFrame:
        return time_range.filter(
            self._stored(name, lambda table: table.read(time_range))
        )

    def feed(self, name: str) -> DataFrame:
        """Return all records of the alert, audit, sensor or raw response feed."""
        return Landing(self._spark, self._folder).read(name)

    def feeds(self, *names: str) -> dict[str, DataFrame]:
        """Return the given feeds keyed by name, defaulting to the three device feeds."""
        return {name: self.feed(name) for name in names or schemas.FEED_SCHEMAS}

    def branch_feed(self) -> DataFrame:
        """Return all alerts from branch office devices."""
        return self._read("branch_feed", schemas.BRANCH_FEED)

    def attacks(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Return unarchived attacks in the time range. Store reads prune partitions by date."""
        return self._live("attacks", time_range)

    def requests(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Return unarchived web requests from attackers in the time range."""
        return self._live("requests", time_range)

    def credentials(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Return unarchived weak-password logins in the time range."""
        return self._live("credentials", time_range)

    def history(self, time_range: TimeRange = ALL_TIME) -> History:
        """Return unarchived events in the time range from all three event tables."""
        return History(*(self._live(name, time_range) for name in History._fields))

    def ever_stored(self, name: str) -> DataFrame:
        """Return all of a table's events, including archived ones, to deduplicate against."""
        return self._stored(name, EventTable.ever_stored)

    def whole_history(self, *names: str) -> dict[str, DataFrame]:
        """Return :meth:`ever_stored` for the given tables (default: all three), keyed by name."""
        return {name: self.ever_stored(name) for name in names or History._fields}

    def stored_tables(self) -> dict[str, DataFrame]:
        """Return all store tables keyed by name. Tables not yet written are empty."""
        tables = {name: table.read() for name, table in self._store.tables().items()}
        return tables | self.history()._asdict()

    def pages(self) -> DataFrame:
        """Return the cached reverse IP lookup pages."""
        return self._read("reverse_ip_pages", schemas.REVERSE_IP_PAGES)

    def whois(self) -> DataFrame:
        """Return the cached WHOIS records."""
        return self._read("whois_records", schemas.WHOIS_RECORDS)

    def lookups(self) -> Lookups:
        """Return all cached lookups."""
        return Lookups(
            self.pages(), self._read("site_titles", schemas.SITE_TITLES), self.whois()
        )

    def _lines(self, name: str) -> DataFrame:
        if self._holds(f"{name}.txt"):
            return lists.read_lines(self._spark, f"{self._folder}/{name}.txt")
        return self._read(f"{name}_lines", schemas.LIST_LINES)

    def allowlist(self) -> DataFrame:
        """Return the usable entries of ``allowlist.txt``, of its table, or else of the store's."""
        has_list_file = self._holds("allowlist.txt") or self._holds(
            "allowlist_lines.parquet"
        )
        if not has_list_file and self._store.allowlist.exists():
            return self._store.allowlist.read()
        return lists.filter_usable_entries(
            lists.parse_allowlist(self._lines("allowlist"))
        )

    def banlist(self) -> DataFrame:
        """Return the entries of ``banlist.txt``, or of its lines table, as an ``ip`` column."""
        return lists.parse_address_list(self._lines("banlist"))

    def list_file(self, name: str) -> str:
        """Snapshot the allowlist or banlist as text in a scratch folder and return its path."""
        return write_scratch_folder(self._spark, self._lines(name).write.text)
