"""String helpers whose semantics differ from Spark's built-in functions."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    translate,
    when,
)

from wardlake.functions.columns import ColumnOrName, as_column

_MAX_WHITESPACE_CODE_POINT = 0x3000
WHITESPACE = "".join(
    filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return btrim(text, lit(WHITESPACE))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    # translate() is several times slower than lower(), so use it only for non-ASCII strings.
    return when(length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def parse_unsigned_int(text: ColumnOrName, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as a BIGINT; signs or whitespace yield null."""
    text = as_column(text)
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def extract_labelled_value(text: ColumnOrName, label: str) -> Column:
    """Return the stripped value of the first ``Label: value`` line, or '' if there is none.

    The label may be indented and is matched case-insensitively (ASCII only), to suit WHOIS records.
    """
    indent_chars = WHITESPACE.replace("\n", "")
    return strip(
        regexp_extract(text, rf"(?i)(?:\A|\n)[{indent_chars}]*+\Q{label}\E:([^\n]*)", 1)
    )


def format_template(template: str, **values: Column) -> Column:
    """Substitute each ``{name}`` placeholder from ``values``, defaulting to the column ``name``.

    Nulls are rendered as '' and nothing is quoted or escaped.
    """
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(as_column(values.get(name, name)).cast("string"))
    return concat_ws("", *parts)


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
