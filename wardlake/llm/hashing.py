"""Vectorized 64-bit hashing of byte strings and word sequences. Arithmetic is modulo 2 ** 64."""

import numpy as np

from wardlake.llm.ragged import counts_to_bounds, parent_indices, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_BITS_PER_ELEMENT = 8
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64).view(
    np.int64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so each output bit depends on all input bits."""
    bits = values.view(np.uint64) + np.uint64(_GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        bits ^= bits >> shift
        bits *= np.uint64(multiplier)
    bits ^= bits >> 31
    return bits.view(np.int64)


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash slices of ``data``, reading them in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    int64_view = np.ndarray(len(data) + 1, "<i8", padded, strides=(1,))
    hashes = (
        mix64(int64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]) + lengths
    )

    long_slices = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_slices] - 1) // 8
    parents = np.repeat(long_slices, extra_blocks)
    offsets = 8 * concat_ranges(1, extra_blocks)
    masks = _BYTE_PREFIX_MASKS[np.minimum(lengths[parents] - offsets, 8)]
    np.add.at(
        hashes,
        parents,
        mix64(mix64(int64_view[starts[parents] + offsets] & masks) + offsets),
    )
    return mix64(hashes)


def parity_bitmaps(
    hashes: np.ndarray, bounds: np.ndarray, width: int | None = None
) -> np.ndarray:
    """Return one bitmap per list, built by toggling one bit for each of its hashes.

    The Hamming distance between two bitmaps is a lower bound on the size of the lists' symmetric
    difference. Each bitmap has ``width`` 64-bit words, by default sized for the longest list.
    """
    sizes = np.diff(bounds)
    width = width or sizes.max() * _BITS_PER_ELEMENT // 64 + 1
    bitmaps = np.zeros(len(sizes) * width, np.int64)
    np.bitwise_xor.at(
        bitmaps,
        parent_indices(sizes) * width + (hashes >> 6) % width,
        1 << (hashes & 63),
    )
    return bitmaps.reshape(-1, width)


def count_sketches(hashes: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Return a count sketch per list: ``width`` counters, with each hash adding +1 or -1 to one.

    The L1 distance between two sketches is a lower bound on the size of the lists' symmetric
    difference.
    """
    sizes = np.diff(bounds)
    buckets = parent_indices(sizes) * width + (hashes >> 1) % width
    counters = np.bincount(buckets, 1 - 2 * (hashes & 1), len(sizes) * width)
    return counters.astype(np.int32).reshape(-1, width)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64)).view(np.int64)


class RollingHasher:
    """Computes a polynomial rolling hash of any slice of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._prefixes = counts_to_bounds(hashes * _powers(_GOLDEN_GAMMA, len(hashes)))
        self._inverses = _powers(pow(_GOLDEN_GAMMA, -1, 1 << 64), len(hashes) + 1)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each half-open range [start, end)."""
        return mix64(
            (self._prefixes[ends] - self._prefixes[starts]) * self._inverses[starts]
        )
