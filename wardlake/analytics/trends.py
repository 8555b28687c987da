"""Attack trends by day and location, for the on-call report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    stack,
    when,
)

from wardlake.functions.text import null_to_empty
from wardlake.functions.times import (
    HOUR,
    POLL_SECONDS,
    format_day,
    period_index,
    utc_date,
)
from wardlake.operators.keys import most_frequent
from wardlake.runtime.scratch import materialize

TOP_ATTACKERS = 10
CELL_DEGREES = 5
BAN_HOURS = (1, 6, 24, 72, 168)
ROLLUP_WILDCARD = "*"

_DECIMAL_PATTERN = r"\A-?[0-9]{1,3}(?:\.[0-9]{1,10})?\z"


def build_daily_rollup(attacks: DataFrame) -> DataFrame:
    """Count attacks, attackers and targets by day and type, by day, by type, and in total.

    Rows are pre-aggregated by day, type and address, so the exact distinct counts for the four
    grouping sets expand that small table instead of the raw attacks.
    """
    address_counts = (
        attacks.select(
            utc_date("event_time").alias("event_date"),
            null_to_empty("attack_type").alias("kind"),
            posexplode(array("src_ip", "dst_ip")).alias("end", "address"),
        )
        .groupBy("event_date", "kind", (col("end") == 0).alias("is_source"), "address")
        .count()
        .withColumn("day", format_day("event_date"))
    )
    day = col("day")
    attack_type = col("kind")
    is_source = col("is_source")
    grouping_sets = {
        "day_type": (day, attack_type),
        "day": (day, lit(ROLLUP_WILDCARD)),
        "type": (lit(ROLLUP_WILDCARD), attack_type),
        "total": (lit(ROLLUP_WILDCARD), lit(ROLLUP_WILDCARD)),
    }
    group_keys = ("grain", "event_day", "attack_type")
    stack_args = [
        value
        for grain, values in grouping_sets.items()
        for value in (lit(grain), *values)
    ]
    return (
        address_counts.select(
            "*", stack(lit(len(grouping_sets)), *stack_args).alias(*group_keys)
        )
        .groupBy(*group_keys, is_source, "address")
        .agg(F.sum("count").alias("count"))
        .groupBy(*group_keys)
        .agg(
            F.sum(when(is_source, col("count"))).alias("attacks"),
            count(when(is_source, col("address"))).alias("attackers"),
            count(when(~is_source, col("address"))).alias("targets"),
        )
    )


def _with_event_date(attacks: DataFrame) -> DataFrame:
    valid_attacks = attacks.dropna(subset=["src_ip", "event_time"])
    return valid_attacks.withColumn("event_date", utc_date("event_time"))


def rank_top_attackers(attacks: DataFrame, top_n: int = TOP_ATTACKERS) -> DataFrame:
    """Rank the top sources by attack count per UTC date, with their share of the daily total."""
    dated_attacks = _with_event_date(attacks)
    per_source = dated_attacks.groupBy("event_date", "src_ip").agg(
        count("*").alias("attacks"), count_distinct("attack_type").alias("attack_types")
    )
    # Spark applies the rank limit within each task before shuffling by date.
    rank_window = Window.partitionBy("event_date").orderBy(desc("attacks"), "src_ip")
    return (
        per_source.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .join(dated_attacks.groupBy("event_date").count(), "event_date")
        .withColumn("day_share", col("attacks") / col("count"))
        .select(
            "event_date", "rank_no", "src_ip", "attacks", "attack_types", "day_share"
        )
    )


def compute_attacker_turnover(attacks: DataFrame) -> DataFrame:
    """Count new, continuing (active the previous day) and returning attackers per UTC date.

    ``blockable_attacks`` counts the attacks that the previous day's blocklist would have stopped.
    """
    previous_date = lag("event_date").over(
        Window.partitionBy("src_ip").orderBy("event_date")
    )
    gap_days = col("days_away")
    return (
        _with_event_date(attacks)
        .groupBy("src_ip", "event_date")
        .count()
        .withColumn("days_away", datediff("event_date", previous_date))
        .groupBy("event_date")
        .agg(
            F.sum("count").alias("attacks"),
            count("*").alias("attackers"),
            count_if(gap_days.isNull()).alias("new_attackers"),
            count_if(gap_days == 1).alias("continuing_attackers"),
            count_if(gap_days > 1).alias("returning_attackers"),
            F.sum(when(gap_days == 1, col("count")).otherwise(0)).alias(
                "blockable_attacks"
            ),
        )
    )


def backtest_bans(
    attacks: DataFrame, ban_hours: Sequence[int] = BAN_HOURS
) -> DataFrame:
    """Compute how many attacks each ban duration would have blocked, and at what cost.

    A ban starts at the poll after an attack, and each subsequent attack renews it. The cost is the
    number of ``bans`` and their total duration, ``banned_hours``.
    """
    polls_per_hour = HOUR // POLL_SECONDS
    previous_poll = lag("poll").over(Window.partitionBy("src_ip").orderBy("poll"))
    gap = col("gap")
    ban_polls = col("ban_hours") * polls_per_hour
    return (
        _with_event_date(attacks)
        .groupBy("src_ip", period_index("event_time", POLL_SECONDS).alias("poll"))
        .count()
        .withColumn("gap", col("poll") - previous_poll)
        .withColumn("ban_hours", explode(lit(sorted(set(ban_hours)))))
        .groupBy("ban_hours")
        .agg(
            F.sum("count").alias("attacks"),
            F.sum(when(gap <= ban_polls, col("count")).otherwise(0)).alias(
                "blocked_attacks"
            ),
            count_if(gap.isNull() | (gap > ban_polls)).alias("bans"),
            (F.sum(least(gap, ban_polls)) / polls_per_hour).alias("banned_hours"),
        )
        .withColumn("blocked_share", col("blocked_attacks") / col("attacks"))
    )


def _grid_cell(coordinate: str, limit: int, degrees: int) -> Column:
    raw_value = col(coordinate)
    value = raw_value.try_cast("double")
    is_valid_coordinate = raw_value.rlike(_DECIMAL_PATTERN) & value.between(
        -limit, limit
    )
    return when(is_valid_coordinate, floor(value / degrees) * degrees).cast("int")


def build_origin_grid(attacks: DataFrame, degrees: int = CELL_DEGREES) -> DataFrame:
    """Count attacks and attackers per grid cell, and add the cell's most frequent location.

    Blank, malformed and out-of-range coordinates are excluded.
    """
    cell_columns = {
        "cell_longitude": _grid_cell("longitude", 180, degrees),
        "cell_latitude": _grid_cell("latitude", 90, degrees),
    }
    keys = list(cell_columns)
    # Each source has few locations, so pre-aggregating leaves far fewer coordinates to parse.
    source_locations = attacks.groupBy(
        "src_ip", "longitude", "latitude", "geo_address"
    ).count()
    geolocated = materialize(source_locations.withColumns(cell_columns)).dropna(
        subset=keys
    )
    counts = geolocated.groupBy(keys).agg(
        F.sum("count").alias("attacks"), count_distinct("src_ip").alias("attackers")
    )
    named_locations = geolocated.filter(col("geo_address") != "")
    top_locations = most_frequent(
        named_locations, keys, "geo_address", "top_place", weight="count"
    )
    return counts.join(top_locations, keys, "left")
