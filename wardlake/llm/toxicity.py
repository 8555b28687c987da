"""Detection of toxic documents and their offending sentences from document-level labels.

This is multiple-instance learning with a noisy-or (Maron and Lozano-Pérez, 1998). A logistic model
over hashed words and word stems gives each sentence a probability of being toxic, and a document is
toxic if any of its sentences is. Fitting to document labels therefore also yields sentence-level
attribution. A sentence without evidence contributes nothing, and a small leak term accounts for
positive labels that no sentence explains.

Benign words also get small weights, which would saturate the score of a very long document. To
correct this length bias, the model learns the per-word rate of such weak evidence in non-toxic
texts, and discounts it for the words beyond their average length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, row_number, xxhash64

from wardlake.llm.batches import Batches, Columns, map_batches, chunk_by_text_size
from wardlake.llm.corpus import stage, select_texts
from wardlake.llm.hashing import hash_bytes, mix64
from wardlake.llm.ragged import (
    counts_to_bounds,
    from_strings,
    parent_indices,
    segment_sums,
    to_lists,
    to_strings,
)
from wardlake.llm.words import Words, is_space, split_normalized_words

SAMPLE_PER_LABEL = 4000
SAMPLE_BYTES = 1 << 25

_NUM_FEATURES = 1 << 22
_STEM_BYTES = (4, 5, 6, 7)
_BIAS = -5.0
_LEAK = 0.02
_ITERATIONS = 120
_INITIAL_LEARNING_RATE = 0.6
_L1_PENALTY = 0.25
# Below this hazard, a sentence's toxicity probability is under 0.5 and counts as weak evidence.
_DECISIVE_HAZARD = np.log(2)
# Safety factor: unseen texts may accumulate weak evidence at this multiple of the training rate.
_MARGIN = 4


@dataclass(frozen=True)
class ToxicityModel:
    """The hashed features that indicate a toxic sentence, and their weights in log odds.

    For each word beyond ``usual_words``, up to ``allowance`` of weak evidence is discounted.
    """

    features: np.ndarray
    weights: np.ndarray
    usual_words: float = 0.0
    allowance: float = 0.0


class _Sentences(NamedTuple):
    """The sentences of a chunk, their words, and each document's bounds among the sentences."""

    texts: pa.Array
    words: Words
    bounds: np.ndarray


def _split_sentences(texts: pa.Array) -> _Sentences:
    """Split texts after each line feed, and after the first whitespace that follows . ! or ?."""
    data, text_bounds = from_strings(texts)
    is_split = np.append(False, data == ord("\n"))
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_split[2:] |= is_terminator[:-1] & is_space(data[1:])
    is_split[text_bounds] = True
    split_points = np.flatnonzero(is_split)
    sentences = to_strings(data, split_points)
    return _Sentences(
        sentences,
        split_normalized_words(sentences),
        np.searchsorted(split_points, text_bounds),
    )


def _featurize_distinct_words(
    words: Words,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's index into the distinct words, plus their hashes and feature rows."""
    word_ids, hashes = pd.factorize(words.hashes())
    representatives = np.empty(len(hashes), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    starts = words.starts[representatives]
    lengths = words.lengths[representatives]
    stems = [
        mix64(hash_bytes(words.data, starts, np.minimum(lengths, n)) + n)
        for n in _STEM_BYTES
    ]
    return (
        word_ids,
        hashes,
        (np.stack([hashes, *stems], axis=1) % _NUM_FEATURES).astype(np.int32),
    )


def _hazards(evidence: np.ndarray) -> np.ndarray:
    """Convert each sentence's weight sum to a hazard, -ln(1 - p), which is additive in a noisy-or."""
    return np.logaddexp(0, _BIAS + evidence) - np.logaddexp(0, _BIAS)


class _SentenceBags:
    """The training documents as bags of sentences, with the gradient of their log loss."""

    def __init__(self, chunks: list[pa.RecordBatch]) -> None:
        parts, word_id_offset = [], 0
        for chunk in chunks:
            sentences = _split_sentences(chunk["text"])
            word_ids, hashes, features = _featurize_distinct_words(sentences.words)
            lengths = sentences.words.counts
            bag_sizes = segment_sums(lengths > 0, sentences.bounds, np.int64)
            labels = chunk["toxic"].to_numpy()
            word_ids = (word_ids + word_id_offset).astype(np.int32)
            parts.append(
                (word_ids, hashes, features, lengths[lengths > 0], bag_sizes, labels)
            )
            word_id_offset += len(hashes)
        word_ids, hashes, features, lengths, bag_sizes, labels = map(
            np.concatenate, zip(*parts)
        )
        parts.clear()

        _, first_indices, global_word_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        self.features, columns = np.unique(features[first_indices], return_inverse=True)
        self._columns_of_word = columns.T.copy()
        self._words = global_word_ids[word_ids]
        self._sentence_lengths = lengths
        self._sentence_bounds = counts_to_bounds(lengths)
        self._bag_sizes = bag_sizes[bag_sizes > 0]
        self._is_toxic = labels[bag_sizes > 0] == 1

    def _evidence(self, weights: np.ndarray) -> np.ndarray:
        word_weights = weights[self._columns_of_word].sum(axis=0)
        return segment_sums(word_weights.take(self._words), self._sentence_bounds)

    def background(self, weights: np.ndarray) -> tuple[float, float]:
        """Return the mean word count of the non-toxic bags, and their weak evidence per word.

        The rate is smoothed with one extra weak sentence, so a small sample cannot yield zero.
        """
        is_non_toxic = np.repeat(~self._is_toxic, self._bag_sizes)
        hazards = _hazards(self._evidence(weights))[is_non_toxic]
        num_words = max(self._sentence_lengths[is_non_toxic].sum(), 1)
        weak_evidence = hazards[hazards < _DECISIVE_HAZARD].sum() + _DECISIVE_HAZARD
        return (
            num_words / max(np.count_nonzero(~self._is_toxic), 1),
            weak_evidence / num_words,
        )

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the loss with respect to the weights of ``features``."""
        evidence = self._evidence(weights)
        bag_hazards = np.minimum(
            _LEAK + segment_sums(_hazards(evidence), counts_to_bounds(self._bag_sizes)),
            50,
        )
        bag_grad = np.where(self._is_toxic, -1 / np.expm1(bag_hazards), 1)
        sentence_grad = np.repeat(bag_grad, self._bag_sizes) / (
            1 + np.exp(-_BIAS - evidence)
        )
        word_grad = np.bincount(
            self._words, np.repeat(sentence_grad, self._sentence_lengths)
        )
        return sum(
            np.bincount(columns, word_grad, len(weights))
            for columns in self._columns_of_word
        )


def _fit(bags: _SentenceBags) -> ToxicityModel:
    """Minimize L1-regularized log loss over weights >= 0, using Adam with learning rate decay."""
    weights, first_moment, second_moment = np.zeros((3, len(bags.features)))
    for iteration in range(_ITERATIONS):
        grad = bags.gradient(weights) + _L1_PENALTY
        first_moment += 0.2 * (grad - first_moment)
        second_moment += max(0.05, 1 / (iteration + 1)) * (grad**2 - second_moment)
        learning_rate = _INITIAL_LEARNING_RATE * (1 - iteration / _ITERATIONS)
        weights = np.maximum(
            weights - learning_rate * first_moment / (np.sqrt(second_moment) + 1), 0
        )
    mean_words, background_rate = bags.background(weights)
    return ToxicityModel(
        bags.features[weights > 0],
        weights[weights > 0],
        mean_words,
        _MARGIN * background_rate,
    )


def _limit_bytes(limit: int, chunks: Batches) -> Batches:
    """Yield chunks until their cumulative size reaches ``limit`` bytes."""
    for chunk in chunks:
        if limit > 0:
            yield chunk
        limit -= chunk.nbytes


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_label: int = SAMPLE_PER_LABEL,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on the documents labeled 0 or 1 in ``labels`` (doc_id, toxic); conflicts resolve to 1.

    A single task fits the model on a sample of whole texts, selected by doc_id hash: at most
    ``sample_per_label`` per label, and about ``sample_bytes`` in total. The labels are interleaved
    so that the byte limit does not exclude the minority class. Without training data, the model
    scores every text as non-toxic.
    """
    grouped_labels = labels.where(col("toxic").isin(0, 1)).groupBy("doc_id")
    doc_labels = stage(
        grouped_labels.agg(
            F.max("toxic").alias("toxic"), xxhash64("doc_id").alias("draw")
        )
    )
    negatives, positives = (
        doc_labels.where(col("toxic") == label).orderBy("draw").limit(sample_per_label)
        for label in (0, 1)
    )
    sample = (
        select_texts(docs)
        .join(broadcast(negatives.union(positives)), "doc_id")
        .distinct()
    )

    def fit(batches: Batches) -> Iterator[Columns]:
        if chunks := list(_limit_bytes(sample_bytes, chunk_by_text_size(batches))):
            yield {
                name: [value]
                for name, value in vars(_fit(_SentenceBags(chunks))).items()
            }

    rank_in_label = row_number().over(
        Window.partitionBy("toxic").orderBy("draw", "text")
    )
    ranked_df = sample.repartition(1).withColumn("turn", rank_in_label)
    interleaved_df = ranked_df.sortWithinPartitions("turn", desc("toxic")).drop("turn")
    schema = "features ARRAY<INT>, weights ARRAY<DOUBLE>, usual_words DOUBLE, allowance DOUBLE"
    features, weights, *background = map_batches(
        interleaved_df, fit, schema
    ).first() or ([], [])
    return ToxicityModel(np.array(features, np.int32), np.array(weights), *background)


def _text_hazards(
    hazards: np.ndarray, bounds: np.ndarray, max_discount: np.ndarray
) -> np.ndarray:
    """Sum each text's hazards minus its weak-evidence discount, floored at its maximum hazard."""
    discount = np.minimum(
        segment_sums(np.where(hazards < _DECISIVE_HAZARD, hazards, 0), bounds),
        max_discount,
    )
    totals = segment_sums(hazards, bounds) - discount
    np.maximum.at(totals, parent_indices(np.diff(bounds)), hazards)
    return totals


def _score_chunk(
    model: ToxicityModel, weights: np.ndarray, least_score: float, chunk: pa.RecordBatch
) -> Columns:
    sentences, words, bounds = _split_sentences(chunk["text"])
    word_ids, _, features = _featurize_distinct_words(words)
    hazards = _hazards(
        segment_sums(weights.take(features).sum(axis=1).take(word_ids), words.bounds)
    )
    scores = -np.expm1(-hazards)
    max_discount = model.allowance * np.maximum(
        segment_sums(words.counts, bounds) - model.usual_words, 0
    )

    flagged = np.flatnonzero(scores >= least_score)
    flagged_bounds = np.searchsorted(flagged, bounds)
    char_offsets = counts_to_bounds(pc.utf8_length(sentences).to_numpy())
    starts = (
        char_offsets[flagged]
        - char_offsets[bounds[parent_indices(np.diff(flagged_bounds))]]
    )
    fields = {
        "start": starts,
        "text": sentences.take(flagged),
        "score": scores[flagged],
    }
    return {
        "doc_id": chunk["doc_id"],
        "score": -np.expm1(-_LEAK - _text_hazards(hazards, bounds, max_discount)),
        "offending": to_lists(
            pa.record_batch(fields).to_struct_array(), flagged_bounds
        ),
    }


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, least_score: float = 0.5
) -> DataFrame:
    """Return doc_id, score and offending for every row, based only on its text.

    ``score`` is the probability that the document is toxic; a null or empty text gets the minimum,
    about 0.02. Length alone neither makes a text toxic nor masks a toxic sentence. ``offending``
    lists the sentences that individually score at least ``least_score``, each with its zero-based
    start offset in code points. Duplicate rows and null ids are preserved.
    """

    def score(batches: Batches) -> Iterator[Columns]:
        weights = np.zeros(_NUM_FEATURES)
        weights[model.features] = model.weights
        return (
            _score_chunk(model, weights, least_score, chunk)
            for chunk in chunk_by_text_size(batches)
        )

    sentence_type = "STRUCT<start BIGINT, text STRING, score DOUBLE>"
    schema = f"doc_id BIGINT, score DOUBLE, offending ARRAY<{sentence_type}>"
    return map_batches(select_texts(docs), score, schema)
