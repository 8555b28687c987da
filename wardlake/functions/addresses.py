"""Column expressions for IPv4 addresses and CIDR networks.

A valid address is exactly four decimal octets of 1 to 3 ASCII digits, each at most 255.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    lit,
    shiftright,
    struct,
    substring_index,
    when,
)

from wardlake.functions.columns import ColumnOrName, as_column

ADDRESS_BITS = 32

_OCTET_SHIFTS = (24, 16, 8, 0)
_OCTET_PATTERN = r"(?:\d\d?|[01]\d\d|2[0-4]\d|25[0-5])"
_ADDRESS_PATTERN = (
    rf"{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}"
)
# The RFC 1918 private networks 10/8, 172.16/12 and 192.168/16. Excludes loopback and link-local.
_PRIVATE_PREFIX_PATTERN = r"(?:0?10|172\.0?(?:1[6-9]|2[0-9]|3[01])|192\.168)\."


def _full_match(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    return text.isNotNull() & text.rlike(rf"\A{pattern}\z")


def is_valid(address: ColumnOrName) -> Column:
    """Return whether the string is a valid IPv4 address; false for null."""
    return _full_match(address, _ADDRESS_PATTERN)


def is_private(address: ColumnOrName) -> Column:
    """Return whether the string is a valid address in a private network; false for null."""
    return _full_match(address, f"(?={_PRIVATE_PREFIX_PATTERN}){_ADDRESS_PATTERN}")


def is_external(address: ColumnOrName) -> Column:
    """Return whether the string is a valid address outside the private networks; false for null."""
    return _full_match(address, f"(?!{_PRIVATE_PREFIX_PATTERN}){_ADDRESS_PATTERN}")


def address_kind(address: ColumnOrName) -> Column:
    """Classify an address as 'private', 'external' or 'invalid'."""
    return (
        when(is_private(address), "private")
        .when(is_valid(address), "external")
        .otherwise("invalid")
    )


def _extract_octet(address: ColumnOrName, position: int) -> Column:
    # Avoid split_part(), which compiles its delimiter as a regex for every row.
    return substring_index(substring_index(address, ".", position), ".", -1).try_cast(
        "bigint"
    )


def ip_to_long(address: ColumnOrName) -> Column:
    """Return the big-endian 32-bit value of an address as a BIGINT, or null if it is invalid."""
    shifted_octets = [
        _extract_octet(address, n) * (1 << shift)
        for n, shift in enumerate(_OCTET_SHIFTS, start=1)
    ]
    return when(is_valid(address), reduce(operator.add, shifted_octets))


def long_to_ip(ip_number: ColumnOrName) -> Column:
    """Format a numeric address in dotted-decimal notation without leading zeros."""
    octets = [
        shiftright(ip_number, shift).bitwiseAND(255).cast("string")
        for shift in _OCTET_SHIFTS
    ]
    return when(as_column(ip_number).isNotNull(), concat_ws(".", *octets))


def network_size(prefix_len: ColumnOrName) -> Column:
    """Return the number of addresses in a network with this prefix length."""
    host_bits = ADDRESS_BITS - as_column(prefix_len)
    return call_function("shiftleft", lit(1).cast("bigint"), host_bits)


def network_start(ip_number: ColumnOrName, prefix_len: ColumnOrName) -> Column:
    """Return the numeric network address of ``ip_number`` for the given prefix length."""
    return as_column(ip_number).bitwiseAND(-network_size(prefix_len))


def format_cidr(first_number: ColumnOrName, prefix_len: ColumnOrName) -> Column:
    """Format a network in CIDR notation, ``address/prefix``."""
    return concat(
        long_to_ip(first_number), lit("/"), as_column(prefix_len).cast("string")
    )


def parse_network(cidr: ColumnOrName) -> Column:
    """Parse an address or CIDR network into a struct of prefix_len, first_number and last_number.

    A bare address is treated as a /32. Other notations and networks with host bits set return null,
    because guessing what a mistyped entry meant could allowlist far more addresses than intended.
    """
    cidr = as_column(cidr)
    first_number = ip_to_long(substring_index(cidr, "/", 1))
    prefix_len = when(
        cidr.contains("/"), substring_index(cidr, "/", -1).try_cast("int")
    ).otherwise(ADDRESS_BITS)
    is_well_formed = _full_match(
        cidr, rf"{_ADDRESS_PATTERN}(?:/(?:3[0-2]|[0-2]?[0-9]))?"
    )
    return when(
        is_well_formed & (network_start(first_number, prefix_len) == first_number),
        struct(
            prefix_len.alias("prefix_len"),
            first_number.alias("first_number"),
            first_number.bitwiseOR(network_size(prefix_len) - 1).alias("last_number"),
        ),
    )


def in_network(address: ColumnOrName, cidr: ColumnOrName) -> Column:
    """Return whether the address is in the network; false if either is malformed."""
    network = parse_network(cidr)
    is_in_range = ip_to_long(address).between(
        network["first_number"], network["last_number"]
    )
    return coalesce(is_in_range, lit(False))
