"""Column functions for building and parsing HTTP request fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    regexp_replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from wardlake.functions.columns import ColumnOrName, as_column
from wardlake.functions.text import null_to_empty, strip, parse_unsigned_int

_MAX_STATUS_DIGITS = 9


def build_request_url(
    address: ColumnOrName, port: ColumnOrName, uri: ColumnOrName
) -> Column:
    """Concatenate ``address:port`` and the URI, without a scheme; null if any part is null."""
    return concat(address, lit(":"), port, uri)


def uri_path(uri: ColumnOrName) -> Column:
    """Return the path of a URI (everything before the first '?')."""
    return substring_index(uri, "?", 1)


def uri_query(uri: ColumnOrName) -> Column:
    """Return the query string of a URI (everything after the first '?'), or null if absent."""
    start = instr(uri, "?")
    return when(start > 0, substr(uri, start + 1))


def url_uri(url: ColumnOrName) -> Column:
    """Return the URI of a stored URL (from the first '/'), or null if it has no '/'."""
    start = instr(url, "/")
    return when(start > 0, substr(url, start))


def url_path(url: ColumnOrName) -> Column:
    """Return the path of a stored URL (first '/' up to the next '?'), or null if it has no '/'."""
    return uri_path(url_uri(url))


def clean_body(body: ColumnOrName) -> Column:
    """Strip surrounding whitespace from a request body and replace null with ''."""
    return null_to_empty(strip(body))


def parse_status_code(text: ColumnOrName) -> Column:
    """Parse a status code of 1 to 9 digits as an INT, or return null if it is invalid."""
    return parse_unsigned_int(text, _MAX_STATUS_DIGITS).cast("int")


def is_success_status(status: ColumnOrName) -> Column:
    """Check whether a numeric status code is in the 2xx range."""
    return as_column(status).between(200, 299)


def percent_decode(text: ColumnOrName) -> Column:
    """Decode '+' and the escapes %00 to %7F once, leaving any other '%' unchanged.

    Attack payloads are often deliberately malformed, and ``url_decode`` alone would fail on them.
    """
    return url_decode(regexp_replace(text, "%(?![0-7][0-9A-Fa-f])", "%25"))
