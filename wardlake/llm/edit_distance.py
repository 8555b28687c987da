"""Levenshtein distance between integer sequences.

Batches of pairs use a vectorized diagonal-transition algorithm (Ukkonen, 1985), which is quadratic
in the number of edits. Pairs with many edits are processed individually, using Myers' bit-vector
algorithm (1999) on Python integers.
"""

import numpy as np

_STRIP_ROWS = 4096
_EDITS_BY_DIAGONALS = 128
_INITIAL_BAND_WIDTH = 16
_SMALL_PAIR_COUNT = 4
_COMPARISON_BATCH_SIZE = 1 << 20


def _strip_common_prefix(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    min_length = min(len(left), len(right))
    prefix_length = np.append(left[:min_length] == right[:min_length], False).argmin()
    return left[prefix_length:], right[prefix_length:]


def _steps_below(
    strip: list[int], columns: list[int], steps_above: list[int]
) -> list[int]:
    """Propagate the horizontal deltas of one DP matrix row down through a strip of rows."""
    match_masks: dict[int, int] = {}
    for row, symbol in enumerate(strip):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(strip)) - 1
    last_row = len(strip) - 1
    pos_vert, neg_vert, deltas = full_mask, 0, []
    for symbol, delta in zip(columns, steps_above):
        matches = match_masks.get(symbol, 0)
        x_vert = matches | neg_vert
        matches |= delta < 0
        x_horiz = ((matches & pos_vert) + pos_vert) ^ pos_vert | matches
        pos_horiz = neg_vert | ~(x_horiz | pos_vert)
        neg_horiz = pos_vert & x_horiz
        deltas.append((pos_horiz >> last_row & 1) - (neg_horiz >> last_row & 1))
        pos_horiz = pos_horiz << 1 | (delta > 0)
        neg_horiz = neg_horiz << 1 | (delta < 0)
        pos_vert = (neg_horiz | ~(x_vert | pos_horiz)) & full_mask
        neg_vert = pos_horiz & x_vert
    return deltas


def edit_distance(left: np.ndarray, right: np.ndarray, band: int | None = None) -> int:
    """Return the minimum number of insertions, deletions and substitutions between two sequences.

    With ``band``, the DP matrix is filled only that far from its main diagonal (Ukkonen, 1985).
    The result is then an upper bound, and is exact if the distance is at most ``band``.
    """
    rows, columns = left.tolist(), right.tolist()
    band = len(rows) + len(columns) if band is None else band
    deltas = [1] * len(columns)
    for start in range(0, len(rows), _STRIP_ROWS):
        window = slice(max(start - band, 0), start + _STRIP_ROWS + band)
        deltas[window] = _steps_below(
            rows[start : start + _STRIP_ROWS], columns[window], deltas[window]
        )
    return len(rows) + sum(deltas)


def _passes_bigram_filter(max_edits: int, left: np.ndarray, right: np.ndarray) -> bool:
    """Check whether the unmatched bigram count allows ``max_edits``; an edit adds at most four."""
    bigrams = [(seq[:-1].astype(np.int64) << 32) + seq[1:] for seq in (left, right)]
    bigram_ids = np.unique(np.concatenate(bigrams), return_inverse=True)[1]
    count_diffs = np.bincount(bigram_ids, np.repeat([1, -1], list(map(len, bigrams))))
    return np.abs(count_diffs).sum() <= 4 * max_edits


def is_within_distance(max_edits: int, left: np.ndarray, right: np.ndarray) -> bool:
    """Return whether the edit distance is at most ``max_edits``.

    A Hamming-distance upper bound is tried first and then a narrow band, so near-duplicates take
    linear time. So do unrelated sequences, which the bigram filter rejects.
    """
    left, right = _strip_common_prefix(left, right)
    left, right = sorted(_strip_common_prefix(left[::-1], right[::-1]), key=len)
    upper_bound = len(right) - np.count_nonzero(left == right[: len(left)])
    if upper_bound <= max_edits or not _passes_bigram_filter(max_edits, left, right):
        return upper_bound <= max_edits
    bands = (_STRIP_ROWS, max_edits) if max_edits > _STRIP_ROWS else (max_edits,)
    return any(edit_distance(right, left, band) <= max_edits for band in bands)


def _common_prefix_lengths(
    values: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of offsets, capped at ``max_lengths``.

    Values are compared in strides of increasing size.
    """
    lengths, active, stride = (
        np.zeros(len(left), np.int64),
        np.flatnonzero(max_lengths > 0),
        1,
    )
    while len(active):
        offsets = lengths[active, None] + np.arange(stride)
        left_values, right_values = (
            values.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        stop_mask = (left_values != right_values) | (
            offsets >= max_lengths[active, None]
        )
        still_active = ~stop_mask.any(axis=1)
        lengths[active] += np.where(still_active, stride, stop_mask.argmax(axis=1))
        active = active[still_active]
        stride = min(4 * stride, _COMPARISON_BATCH_SIZE // (len(active) + 1) + 1)
    return lengths


def are_within_distance(
    max_edits: np.ndarray,
    values: np.ndarray,
    bounds: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return whether each pair of sequences is within its ``max_edits`` edit distance.

    ``left`` and ``right`` are sequence indices into the ragged array of ``values`` and ``bounds``.
    """

    def get_pair_args(pair: int) -> tuple[int, np.ndarray, np.ndarray]:
        return max_edits[pair], *(
            values[bounds[k] : bounds[k + 1]] for k in (left[pair], right[pair])
        )

    n_rows, n_columns = (bounds[side + 1] - bounds[side] for side in (left, right))
    result, pending = np.zeros(len(left), bool), np.flatnonzero(
        np.abs(n_columns - n_rows) <= max_edits
    )
    # For each pair and diagonal, the furthest row reachable with the current number of edits.
    furthest = np.zeros((len(pending), 1), np.int64)
    for n_edits in range(_EDITS_BY_DIAGONALS):
        # With only a few pairs left, a vectorized step costs more than it saves.
        if len(pending) <= n_edits // _INITIAL_BAND_WIDTH * _SMALL_PAIR_COUNT:
            break
        diagonals = np.arange(-n_edits, n_edits + 1)
        last_row = n_rows[pending, None]
        last_column = n_columns[pending, None]
        max_row = np.minimum(last_row, last_column - diagonals)
        furthest = np.minimum(furthest, max_row)
        left_starts, right_starts = (
            bounds[side[pending], None] + furthest for side in (left, right)
        )
        prefix_args = (
            array.ravel()
            for array in (left_starts, right_starts + diagonals, max_row - furthest)
        )
        furthest += _common_prefix_lengths(values, *prefix_args).reshape(furthest.shape)

        is_match = ((furthest == last_row) & (furthest + diagonals == last_column)).any(
            axis=1
        )
        result[pending[is_match]] = True
        still_pending = ~is_match & (n_edits < max_edits[pending])
        if n_edits == _INITIAL_BAND_WIDTH:
            needs_filter = still_pending & (max_edits[pending] >= _EDITS_BY_DIAGONALS)
            still_pending[needs_filter] = [
                _passes_bigram_filter(*get_pair_args(pair))
                for pair in pending[needs_filter]
            ]
        pending = pending[still_pending]
        padded = np.pad(
            furthest[still_pending], [(0, 0), (2, 2)], constant_values=-len(values)
        )
        furthest = np.maximum(
            padded[:, :-2], np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1
        )
    for pair in pending:
        result[pair] = is_within_distance(*get_pair_args(pair))
    return result
