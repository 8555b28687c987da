"""Pure-Python, non-vectorised reference implementations of tokenization, hashing and SimHash."""

import math
import re
import unicodedata
from collections import Counter
from functools import cache

UINT64_MODULUS = 2**64


def normalise_text(text: str | None) -> str:
    """Lowercase letters, replace digits with 0, and replace other characters with spaces."""
    categorised = (
        (unicodedata.category(char)[0], char.lower()[0]) for char in text or ""
    )
    return "".join(
        char if category in "LM" else "0" if category == "N" else " "
        for category, char in categorised
    )


def reference_tokenize(text: str | None) -> list[bytes]:
    """Normalise a text, then split it on spaces and before each CJK character."""
    return [
        word.encode()
        for word in re.sub("(?=[　-鿿])", " ", normalise_text(text)).split()
    ]


def splitmix64(state: int) -> int:
    """Apply one step of SplitMix64."""
    bits = (state + 0x9E3779B97F4A7C15) % UINT64_MODULUS
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9 % UINT64_MODULUS
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB % UINT64_MODULUS
    return bits ^ bits >> 31


@cache
def plain_hash(word: bytes) -> int:
    """Hash a word in 8-byte chunks."""
    chunks = {
        offset: int.from_bytes(word[offset : offset + 8], "little")
        for offset in range(0, len(word), 8)
    }
    tail_hash = sum(
        splitmix64(splitmix64(chunk) + offset)
        for offset, chunk in chunks.items()
        if offset
    )
    return splitmix64(splitmix64(chunks[0]) + len(word) + tail_hash)


def reference_simhash(text: str | None) -> int:
    """Return the weighted SimHash of a text's distinct words as a signed 64-bit integer."""
    bit_sums = [0] * 64
    for word, count in Counter(reference_tokenize(text)).items():
        length = min(len(word), 15)
        word_hash = splitmix64(plain_hash(word) & 0xFFFFFFF0 | length)
        weight = int(length * min(1 + math.log(count), 8))
        bit_sums = [
            total + (weight if word_hash >> bit & 1 else -weight)
            for bit, total in enumerate(bit_sums)
        ]
    return sum(
        1 << bit for bit, total in enumerate(bit_sums) if total > 0
    ) - UINT64_MODULUS * (bit_sums[-1] > 0)
