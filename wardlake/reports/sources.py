"""Reports on observed source IPs and their geolocations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from wardlake.functions.lines import format_geo_line
from wardlake.operators.keys import first_per_key, stack
from wardlake.operators.time_range import ALL_TIME, TimeRange
from wardlake.sinks.store import History

_GEO_COLUMNS = ["longitude", "latitude", "geo_address"]


def distinct_sources(events: DataFrame, time_range: TimeRange = ALL_TIME) -> DataFrame:
    """Return the distinct non-null ``src_ip`` values of an event table, without normalization.

    For the attacks table, the result is the blocklist.
    """
    return time_range.filter(events).select("src_ip").dropna().distinct()


def sources_by_table(history: History, time_range: TimeRange = ALL_TIME) -> DataFrame:
    """Return each source IP in the time range with one ``in_<table>`` flag per stored table."""
    occurrences = stack(
        time_range.filter(events).select("src_ip", lit(name).alias("table_name"))
        for name, events in history._asdict().items()
    )
    flags = [
        bool_or(col("table_name") == name).alias(f"in_{name}")
        for name in History._fields
    ]
    return occurrences.dropna().groupBy("src_ip").agg(*flags)


def attacker_locations(
    attacks: DataFrame, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Return each source IP's geolocation from its first stored attack in the time range.

    All location fields come from that one row, even if they are null or empty.
    """
    locations = (
        time_range.filter(attacks)
        .dropna(subset=["src_ip"])
        .select("src_ip", "row_id", *_GEO_COLUMNS)
    )
    first_locations = first_per_key(locations, ["src_ip"], ["row_id"]).drop("row_id")
    return first_locations.fillna("", _GEO_COLUMNS).withColumn(
        "report_line", format_geo_line()
    )
