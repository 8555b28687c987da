"""Vectorized tokenization of a batch of texts into word offsets within a single byte buffer."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlake.llm.hashing import hash_bytes
from wardlake.llm.ragged import counts_to_bounds, from_strings

SPACE = ord(" ")
DIGIT = ord("0")

_TERMINATOR = "\n"
# UTF-8 lead bytes of kana and CJK ideographs, which are written without spaces.
_CJK_LEAD_BYTES = range(0xE3, 0xEA)


class Words(NamedTuple):
    """Word ``k`` is ``data[starts[k]:ends[k]]``; ``bounds`` holds each text's word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_bytes(self.data, self.starts, self.lengths)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def _append_terminator(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(texts.cast(pa.string()), "", _TERMINATOR)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing them."""
    data, text_bounds = from_strings(_append_terminator(texts))
    word_boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
    starts, ends = word_boundaries.reshape(-1, 2).T.copy()
    return Words(data, starts, ends, np.searchsorted(starts, text_bounds))


def _normalize_code_point(code_point: int) -> int:
    category = unicodedata.category(chr(code_point))[0]
    return (
        ord(chr(code_point).lower()[0])
        if category in "LM"
        else DIGIT if category == "N" else SPACE
    )


def normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and bounds of the normalized texts, each with a trailing space added.

    Letters are lowercased, digits become 0, and every other character becomes a space.
    """
    terminated = _append_terminator(texts)
    code_points = np.frombuffer(
        str(from_strings(terminated)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    alphabet = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    lookup_table = np.zeros(alphabet[-1] + 1, "<u4")
    lookup_table[alphabet] = [
        _normalize_code_point(code_point) for code_point in alphabet
    ]
    return lookup_table.take(code_points), counts_to_bounds(
        pc.utf8_length(terminated).to_numpy()
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into words after :func:`normalize_code_points`. Each ideograph is one word."""
    code_points, text_bounds = normalize_code_points(texts)
    code_points[text_bounds[1:] - 1] = ord(_TERMINATOR)
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    in_word = data > SPACE
    continues_word = (
        in_word
        & np.roll(in_word, 1)
        & ((data < _CJK_LEAD_BYTES[0]) | (data > _CJK_LEAD_BYTES[-1]))
    )
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(in_word & ~np.roll(continues_word, -1)) + 1
    cumulative_counts = np.searchsorted(
        starts, np.flatnonzero(data == ord(_TERMINATOR))
    )
    return Words(data, starts, ends, np.append(0, cumulative_counts))
