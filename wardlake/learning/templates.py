"""Mine templates with variable placeholders from attacker requests.

Paths, queries and bodies are mined separately, because tools combine them freely. Texts with the
same punctuation are aligned token by token. A word that is frequent at its position is kept as a
constant; any other word becomes ``{word}``, and a number becomes ``{n}`` (based on Vaarandi, "A
data clustering algorithm for mining patterns from event logs", 2003).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    stack,
    struct,
    when,
    xxhash64,
    zip_with,
)

from wardlake.functions.web import percent_decode, uri_query, url_path, url_uri
from wardlake.operators.joins import lookup_join
from wardlake.runtime.scratch import materialize

MIN_WORD_SHARE = 0.15
MIN_TEMPLATE_SHARE = 0.0005
MIN_REQUESTS = 3
FALLBACK_TEMPLATE = "{anything else}"

_SLOT_RARE_SHARE = 0.5
_SLOT_RARE_WORDS = 20
_LETTERS, _DIGITS = r"\p{L}+", "[0-9]+"
_TOKEN_PATTERN = f"{_LETTERS}|{_DIGITS}"
_SLOT_NAMES = {_LETTERS: "{word}", _DIGITS: "{n}"}
_NUMBER_PLACEHOLDER = "0"
_MATCH_ALL_PATTERN = "(?s).*"
_REGEX_METACHARACTERS = r"[\\^$.|?*+()\[\]{}]"


def extract_request_parts(requests: DataFrame) -> DataFrame:
    """Return the percent-decoded ``text`` of each request's non-empty path, query and body."""
    parts = {
        "path": url_path("url"),
        "query": uri_query(url_uri("url")),
        "body": col("request_body"),
    }
    stack_args = [value for name, text in parts.items() for value in (lit(name), text)]
    texts = requests.select(
        "src_ip", stack(lit(len(parts)), *stack_args).alias("part", "text")
    )
    return texts.filter(col("text") != "").withColumn("text", percent_decode("text"))


def _extract_tokens() -> Column:
    return regexp_extract_all("form", lit(_TOKEN_PATTERN), 0)


def _find_constant_tokens(forms: DataFrame, min_word_share: float) -> DataFrame:
    """Return, for each layout, an array of the constant words at each token position."""
    layout_totals = forms.groupBy("layout").agg(F.sum("requests").alias("total"))
    word_counts = (
        forms.select(
            "layout",
            "requests",
            posexplode_outer(_extract_tokens()).alias("place", "word"),
        )
        .groupBy("layout", "place", "word")
        .agg(F.sum("requests").alias("requests"))
    )
    min_support = greatest(col("total") * min_word_share, lit(MIN_REQUESTS))
    is_frequent = col("requests") >= min_support
    rare_share = F.sum(when(~is_frequent, col("requests"))) / F.sum("requests")
    # At a high-cardinality position dominated by rare words, a frequent word is just a common
    # value of a variable, not a constant.
    is_slot = (rare_share > _SLOT_RARE_SHARE) & (
        count_if(~is_frequent) >= _SLOT_RARE_WORDS
    )
    frequent_words = collect_list(when(is_frequent, col("word")))
    # The collected arrays are bounded: each position keeps at most 1 / min_word_share words, and
    # a layout has only as many positions as a single text.
    return (
        lookup_join(word_counts, layout_totals, ["layout"], "left")
        .groupBy("layout", "place")
        .agg(when(is_slot, array()).otherwise(frequent_words).alias("words"))
        .groupBy("layout")
        .agg(sort_array(collect_list(struct("place", "words")))["words"].alias("fixed"))
    )


def _build_template_regex() -> Column:
    """Build a regex from a form's punctuation, constant words and wildcards for other tokens."""

    def token_to_pattern(token: Column, constants: Column) -> Column:
        is_variable = ~array_contains(constants, token)
        return (
            when(token == _NUMBER_PLACEHOLDER, _DIGITS)
            .when(is_variable, _LETTERS)
            .otherwise(token)
        )

    separators = split(
        regexp_replace("form", _REGEX_METACHARACTERS, r"\\$0"), _TOKEN_PATTERN
    )
    patterns = zip_with(_extract_tokens(), "fixed", token_to_pattern)
    return array_join(
        zip_with(
            separators, patterns, lambda sep, pattern: concat_ws("", sep, pattern)
        ),
        "",
    )


def _regex_to_template(regex: Column) -> Column:
    """Replace a regex's wildcards with named placeholders and unescape its punctuation."""
    for pattern, name in _SLOT_NAMES.items():
        regex = replace(regex, lit(pattern), lit(name))
    return regexp_replace(regex, r"(?s)\\(.)", "$1")


def _find_frequent_forms(
    texts: DataFrame, min_word_share: float, min_template_share: float
) -> DataFrame:
    """Return (part, form, regex) for the forms whose template meets the minimum support."""
    forms = materialize(
        texts.groupBy("part", "form")
        .agg(F.sum("requests").alias("requests"))
        .withColumn("layout", xxhash64("part", regexp_replace("form", _LETTERS, "a")))
    )
    with_constants = lookup_join(
        forms, _find_constant_tokens(forms, min_word_share), ["layout"], "left"
    )
    with_regex = materialize(
        with_constants.select(
            "part", "form", "requests", _build_template_regex().alias("regex")
        )
    )
    totals = with_regex.groupBy("part").agg(F.sum("requests").alias("total"))
    support = with_regex.groupBy("part", "regex").agg(
        F.sum("requests").alias("support")
    )
    min_support = greatest(col("total") * min_template_share, lit(MIN_REQUESTS))
    frequent_templates = lookup_join(support, totals, ["part"]).filter(
        col("support") >= min_support
    )
    return lookup_join(
        with_regex, frequent_templates, ["part", "regex"], "left_semi"
    ).drop("requests")


def learn_templates(
    requests: DataFrame,
    min_word_share: float = MIN_WORD_SHARE,
    min_template_share: float = MIN_TEMPLATE_SHARE,
) -> DataFrame:
    """Return each part's templates with a matching ``regex``, usage counts and an example.

    Every text is assigned to exactly one template. Texts with an infrequent template are grouped
    under a fallback, so a part has at most ``1 / min_template_share + 1`` templates.
    """
    # A form is a text with every number replaced by a placeholder. Templates are mined from forms.
    texts = materialize(
        extract_request_parts(requests)
        .groupBy(
            "part",
            regexp_replace("text", _DIGITS, _NUMBER_PLACEHOLDER).alias("form"),
            "src_ip",
        )
        .agg(count("*").alias("requests"), F.min("text").alias("example"))
    )
    frequent_forms = _find_frequent_forms(texts, min_word_share, min_template_share)
    return (
        lookup_join(texts, frequent_forms, ["part", "form"], "left")
        .groupBy("part", "regex")
        .agg(
            F.sum("requests").alias("requests"),
            count_distinct("src_ip").alias("sources"),
            F.min("example").alias("example"),
        )
        .withColumn("template", _regex_to_template(col("regex")))
        .fillna({"template": FALLBACK_TEMPLATE, "regex": _MATCH_ALL_PATTERN})
        .select("part", "template", "regex", "requests", "sources", "example")
    )
