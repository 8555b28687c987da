"""IP allowlist matching and CIDR aggregation.

An allowlist has the columns ``entry``, ``prefix_len``, ``first_number`` and ``last_number``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from wardlake.functions.addresses import (
    ADDRESS_BITS,
    ip_to_long,
    format_cidr,
    network_size,
)
from wardlake.functions.columns import once
from wardlake.operators.joins import salted_join
from wardlake.operators.ordering import merge_overlapping_spans

_BLOCK_BITS = 16


def _address_block(ip_number_col: str) -> Column:
    return shiftright(ip_number_col, _BLOCK_BITS)


def _with_covering_entries(
    df: DataFrame, ip_number: Column, allowlist: DataFrame
) -> DataFrame:
    """Add ``_covering``: the entries that contain ``ip_number``, longest prefix first, or null.

    A range join would compare every row with every entry. Instead, entries are bucketed by the
    /16 blocks they overlap, and each row is compared only with the entries in its own block.
    """
    prefix_rank = (-col("prefix_len")).alias("rank")
    network = struct(prefix_rank, "entry", "prefix_len", "first_number", "last_number")
    block_ids = sequence(_address_block("first_number"), _address_block("last_number"))
    networks_by_block = (
        allowlist.withColumn("_block", explode(block_ids))
        .groupBy("_block")
        .agg(sort_array(collect_list(network)).alias("_networks"))
    )
    bucketed = df.withColumn("_number", once(ip_number)).withColumn(
        "_block", _address_block("_number")
    )
    row_ip = col("_number")
    covering = F.filter(
        "_networks", lambda net: row_ip.between(net.first_number, net.last_number)
    )
    joined = salted_join(bucketed, networks_by_block, ["_block"], "left")
    return joined.select(*df.columns, covering.alias("_covering"))


def join_covering_entries(
    df: DataFrame, ip_number: Column, allowlist: DataFrame
) -> DataFrame:
    """Return each row once per entry containing ``ip_number``, adding entry and prefix_len."""
    matches = _with_covering_entries(df, ip_number, allowlist).withColumn(
        "_net", explode("_covering")
    )
    return matches.select(*df.columns, "_net.entry", "_net.prefix_len")


def flag_allowlisted(
    df: DataFrame, allowlist: DataFrame, ip_col: str = "src_ip"
) -> DataFrame:
    """Add ``is_allowlisted`` and ``matched_entry``, the longest-prefix match for the IP address.

    Nested or duplicate entries never produce duplicate rows.
    """
    entry = get("_covering", 0)["entry"]
    return _with_covering_entries(df, ip_to_long(ip_col), allowlist).select(
        *df.columns,
        entry.isNotNull().alias("is_allowlisted"),
        entry.alias("matched_entry")
    )


def exclude_allowlisted(
    df: DataFrame, allowlist: DataFrame, ip_col: str = "src_ip"
) -> DataFrame:
    """Drop rows whose IP address matches an allowlist entry."""
    flagged = flag_allowlisted(df, allowlist, ip_col)
    return flagged.filter(~col("is_allowlisted")).select(df.columns)


def _merge_consecutive_ranges(ip_numbers: DataFrame) -> DataFrame:
    """Merge IP numbers into ranges [low, high) so that each output CIDR lies within one range.

    Addresses are first merged within their /16. Only full /16s can be part of a larger network,
    so only those are merged further. Neither step puts more than 65,536 rows in a group.
    """
    number = col("number")
    unit_ranges = ip_numbers.select(_address_block("number"), number, number + 1).toDF(
        "block", "low", "high"
    )
    block_ranges = merge_overlapping_spans(unit_ranges, ["block"], "low", "high")
    is_partial = col("high") - col("low") < 1 << _BLOCK_BITS
    regrouped = block_ranges.withColumn("block", when(is_partial, col("block")))
    return merge_overlapping_spans(regrouped, ["block"], "low", "high")


def cidr_cover(df: DataFrame, ip_col: str) -> DataFrame:
    """Return the minimal set of CIDR networks that covers exactly the valid IP addresses given."""
    ip_numbers = df.select(once(ip_to_long(ip_col)).alias("number")).dropna().distinct()
    prefix_lengths = explode(sequence(lit(0), lit(ADDRESS_BITS)))
    size = col("addresses")
    # Among the aligned networks of a given size within a range, only the first and last can lack
    # the sibling needed to merge into a supernet.
    first = ceil(col("low") / size)
    last = floor(col("high") / size) - 1
    unpaired = array(
        when(first % 2 == 1, first * size), when(last % 2 == 0, last * size)
    )
    return (
        _merge_consecutive_ranges(ip_numbers)
        .withColumn("prefix_len", prefix_lengths)
        .withColumn("addresses", network_size("prefix_len"))
        .filter(first <= last)
        .withColumn("first_number", explode(array_compact(unpaired)))
        .select(
            format_cidr("first_number", "prefix_len").alias("network"),
            "first_number",
            "addresses",
        )
    )
