"""Extract the list of domains from a reverse IP lookup page.

The pages are HTML, not the well-formed XML that Spark's ``xpath`` requires, so parsing runs in
Python. The parser tracks only tag nesting, which is much faster than a general HTML parser.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from wardlake.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# CSS classes of the lookup service's result list and rows, and the domain cell's 1-based position.
LIST_CLASS = "ResultListWrap"
ROW_CLASS = "ReLists"
DOMAIN_CELL = 2

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Unterminated tokens run to the end of the input, so even malicious markup parses in linear time.
_TOKEN_PATTERN = re.compile(
    r"""
      (?P<text> (?: [^<]++ | <(?![a-z/!?]) )++ )
    | <!-- .*? (?: --> | \Z )
    | < (?P<code> script | style ) [\s/>] .*? (?: </ (?P=code) (?=[\s/>]) [^>]*+ >? | \Z )
    | < (?P<slash> /? ) (?P<tag> [a-z][^\s/>]*+ )
        (?P<attributes> (?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+ ) >?
    | < [^>]*+ >?
    """,
    re.VERBOSE | re.ASCII | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)


@dataclass(slots=True)
class _Element:
    """An open HTML element and its role, if any, in the list > row > cell > link hierarchy."""

    tag: str
    role: str | None = None
    row: int | None = None
    cells: int = 0


def _get_css_class(attributes: str) -> str:
    for name, *value in _ATTRIBUTE_PATTERN.findall(attributes):
        if name.lower() == "class":
            return unescape("".join(value))
    return ""


def _open_child(parent: _Element, tag: str, attributes: str, next_row: int) -> _Element:
    if tag == "ul" and _get_css_class(attributes) == LIST_CLASS:
        return _Element(tag, "list")
    if (
        tag == "li"
        and parent.role == "list"
        and ROW_CLASS in _get_css_class(attributes)
    ):
        return _Element(tag, "row", next_row)
    if tag == "div" and parent.role == "row":
        parent.cells += 1
        return _Element(
            tag, "cell" if parent.cells == DOMAIN_CELL else None, parent.row
        )
    if tag == "a" and parent.role == "cell":
        return _Element(tag, "link", parent.row)
    return _Element(tag)


def parse_page(html: str) -> list[str | None]:
    """Return the domain of each result row in page order; None for a row without link text."""
    domains: list[str | None] = []
    stack, open_tag_counts = [_Element("")], Counter()
    for text, _, slash, tag, attributes in _TOKEN_PATTERN.findall(html):
        current, tag = stack[-1], tag.lower()
        if text:
            if current.role == "link" and domains[current.row] is None:
                domains[current.row] = unescape(text)
        elif slash:
            closed_tag = None
            while open_tag_counts[tag] and closed_tag != tag:
                closed_tag = stack.pop().tag
                open_tag_counts[closed_tag] -= 1
        elif tag and tag not in _VOID_TAGS:
            stack.append(_open_child(current, tag, attributes, len(domains)))
            open_tag_counts[tag] += 1
            if stack[-1].role == "row":
                domains.append(None)
    return domains


@pandas_udf(ArrayType(StringType()))
def page_domains(pages: pd.Series) -> pd.Series:
    """Apply :func:`parse_page` to a column of pages, returning null for null pages."""
    return pages.map(parse_page, na_action="ignore")
