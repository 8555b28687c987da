"""Small test corpora. All text is synthetic, including the low-quality and toxic examples."""

import random
import re
from collections.abc import Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import table

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = {
    "aa": ["ka", "ri", "to", "mun", "sa", "le", "no", "pa", "ti", "ko"],
    "bb": ["sch", "ür", "ge", "ein", "zw", "öl", "be", "rt", "au", "ch"],
    "cc": ["да", "ни", "ко", "ст", "ро", "ве", "ли", "мы", "то", "жи"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "ONE",
    "12345 !!!",
    "no break spaces \u0085 here",
    "nul\x00inside nul",
    "😀 É é İ ß 漢字かな。",
    "<|endoftext|>",
    "x" * 5000,
    "same " * 300,
]


def words_of(text: str | None) -> list[str]:
    """Split a text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(rng: random.Random, num_sentences: int, lang: str = "aa") -> str:
    """Generate random sentences, a few per line."""
    sentences = (
        " ".join(generate_words(rng, rng.randint(6, 14), lang))
        for _ in range(num_sentences)
    )
    return "".join(
        f"{text.capitalize()}.{rng.choice('  ' + chr(10))}" for text in sentences
    ).strip()


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + num_removed] = generate_words(rng, num_added, "bb")
    return words


def numbered(rng: random.Random, texts: Iterable[str | None]) -> dict[int, str | None]:
    """Assign shuffled ids to texts, including negative and BIGINT boundary values."""
    texts = list(texts)
    ids = [-(2**63), 2**63 - 1, 2**63 - 2, *range(-5, 3 * len(texts), 3)][: len(texts)]
    return dict(zip(rng.sample(ids, len(ids)), texts))


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with multiple partitions."""
    return table(spark, "doc_id BIGINT, text STRING", texts.items()).repartition(3)


def find_matching_pairs(items: Mapping, is_match) -> list[tuple]:
    """Compare all pairs of values and return the keys of each match, smaller key first."""
    return [
        (a, b)
        for a, b in combinations(sorted(items), 2)
        if is_match(items[a], items[b])
    ]


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
