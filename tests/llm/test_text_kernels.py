"""The array code that runs inside tasks, against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, words_of
from wardlake.llm import edit_distance
from wardlake.llm.batches import chunk_by_text_size, align_batches_to_groups
from wardlake.llm.hashing import RollingHasher
from wardlake.llm.ragged import counts_to_bounds
from wardlake.llm.simhash import MAX_WEIGHT, SimHashAccumulator
from wardlake.llm.words import split_normalized_words, split_words

fast_settings = settings(deadline=None, database=None, derandomize=True)
TEXTS = st.lists(st.text("ab é漢\n\t\x00 ", max_size=30), min_size=1, max_size=6)


def to_word_lists(words):
    found = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [found[first:end] for first, end in zip(words.bounds, words.bounds[1:])]


@fast_settings
@given(TEXTS)
def test_words_are_split_at_ascii_space_and_hash_alike_only_if_equal(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    assert to_word_lists(words) == [words_of(text) for text in texts]
    flat = [word for text in texts for word in words_of(text)]
    hashes = words.hashes().tolist()
    assert len(set(flat)) == len(set(hashes)) == len(set(zip(flat, hashes)))


def test_long_words_differ_wherever_a_byte_does():
    words = ["a" * place + "b" + "a" * (40 - place) for place in range(41)]
    assert len(set(split_words(pa.array(words)).hashes())) == len(words)


def test_normal_words_ignore_case_punctuation_and_the_values_of_digits():
    texts = ["«Déjà-VU», 2024!", "", "…", "漢字 a\nb"]
    expected = [["déjà", "vu", "0000"], [], [], ["漢", "字", "a", "b"]]
    assert to_word_lists(split_normalized_words(pa.array(texts))) == expected
    assert (
        len(to_word_lists(split_normalized_words(pa.array(EDGE_CASE_TEXTS[1:]))))
        == len(EDGE_CASE_TEXTS) - 1
    )


def test_runs_hash_alike_wherever_they_stand():
    hasher = RollingHasher(split_words(pa.array(["a b c x a b c b a c"])).hashes())
    first, again, shuffled = hasher.between(np.array([0, 4, 7]), np.array([3, 7, 10]))
    assert first == again != shuffled


def test_a_ballot_sets_the_bits_that_have_most_of_the_weight():
    dice = np.random.default_rng(1)
    bounds = counts_to_bounds(np.array([0, 1, 2, 0, 7, 3000, 0]))
    hashes = dice.integers(-(2**63), 2**63, bounds[-1])
    for weights in (
        np.ones_like(hashes),
        dice.integers(1, MAX_WEIGHT + 1, len(hashes)),
    ):
        votes = (2 * (hashes[:, None] >> np.arange(64) & 1) - 1) * weights[:, None]
        is_set = np.array(
            [votes[a:b].sum(axis=0) > 0 for a, b in zip(bounds, bounds[1:])]
        )
        expected = (is_set.astype(np.int64) << np.arange(64)).sum(axis=1)
        assert (
            SimHashAccumulator(weights, bounds).vote(hashes).tolist()
            == expected.tolist()
        )


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for number, symbol in enumerate(left, start=1):
        above, row = row, [number]
        for place, other in enumerate(right):
            row.append(
                min(above[place] + (symbol != other), above[place + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def test_edit_distance_equals_the_full_table_also_across_strips(monkeypatch):
    monkeypatch.setattr(edit_distance, "_STRIP_ROWS", 7)
    dice = np.random.default_rng(2)
    for _ in range(400):
        left, right = (dice.integers(0, 3, dice.integers(0, 25)) for _ in range(2))
        distance = levenshtein(left, right)
        assert edit_distance.edit_distance(left, right) == distance
        assert edit_distance.is_within_distance(distance, left, right)
        assert not edit_distance.is_within_distance(distance - 1, left, right)


def test_a_band_gives_an_upper_bound_that_is_exact_within_it(monkeypatch):
    monkeypatch.setattr(edit_distance, "_STRIP_ROWS", 3)
    dice = np.random.default_rng(3)
    for _ in range(300):
        left, right = (dice.integers(0, 3, dice.integers(0, 30)) for _ in range(2))
        distance = levenshtein(left, right)
        assert edit_distance.edit_distance(left, right, distance) == distance
        assert edit_distance.edit_distance(left, right, dice.integers(0, 4)) >= distance


def test_a_very_long_near_copy_fills_a_small_part_of_the_table(monkeypatch):
    filled = []
    steps_below = edit_distance._steps_below

    def counting(strip, columns, steps):
        filled.append(len(strip) * len(columns))
        return steps_below(strip, columns, steps)

    monkeypatch.setattr(edit_distance, "_steps_below", counting)
    line = np.random.default_rng(4).integers(0, 30_000, 150_000)
    assert edit_distance.is_within_distance(len(line) // 5, line, np.roll(line, 9))
    assert sum(filled) < len(line) ** 2 / 10


def test_unrelated_long_lines_fill_no_table(monkeypatch):
    monkeypatch.delattr(edit_distance, "_steps_below")
    line = np.random.default_rng(5).integers(0, 30_000, 150_000)
    assert not edit_distance.is_within_distance(len(line) // 5, line, line[::-1])


def test_many_pairs_at_once_agree_with_the_full_table(monkeypatch):
    monkeypatch.setattr(edit_distance, "_EDITS_BY_DIAGONALS", 12)
    dice = np.random.default_rng(6)
    lists = [
        dice.integers(0, dice.integers(1, 4), dice.integers(0, 30)) for _ in range(300)
    ]
    flat = np.concatenate(lists), counts_to_bounds(np.array(list(map(len, lists))))
    left, right = dice.integers(0, len(lists), (2, 1500))
    distances = np.array([levenshtein(lists[a], lists[b]) for a, b in zip(left, right)])
    assert edit_distance.are_within_distance(distances, *flat, left, right).all()
    assert not edit_distance.are_within_distance(
        distances - 1, *flat, left, right
    ).any()


def test_batches_are_recut_without_splitting_a_text_or_a_group():
    batch = pa.record_batch(
        {"key": [1, 1, 1, 2, 3, 3], "text": ["ab", "", "c" * 9, "d", "e", ""]}
    )
    assert pa.concat_batches(list(chunk_by_text_size([batch], 4))) == batch
    groups = align_batches_to_groups(iter([batch[:2], batch[2:5], batch[5:]]), ["key"])
    assert [part["key"].to_pylist() for part in groups] == [[1, 1, 1, 2], [3, 3]]
