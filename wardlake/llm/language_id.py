"""Language identification with a nearest-centroid classifier.

Each text is represented as the L2-normalized TF-IDF vector of its hashed character n-grams.
Spherical k-means fits several centroids per language to cover its short, long and mixed texts. A
text is rejected if it is much farther from the nearest centroid than that language's training texts
of similar length. Centroids are stored in a table, so the number of languages is not limited.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from wardlake.llm.batches import Batches, Columns, map_batches, chunk_by_text_size
from wardlake.llm.corpus import stage, staged, select_texts
from wardlake.llm.ragged import from_lists, parent_indices, run_bounds
from wardlake.llm.words import DIGIT, SPACE, normalize_code_points
from wardlake.operators.joins import lookup_join, salted_join
from wardlake.operators.keys import first_per_key, stack
from wardlake.operators.ordering import with_cumulative_offsets

UNDETERMINED = "und"
CENTROIDS = 8
SAMPLE_PER_LANGUAGE = 2000
SAMPLE_BYTES = 1 << 25
# This many centroids use 34 MB per task, and at most twice that as a broadcast variable.
CENTROIDS_PER_PASS = 128

_MAX_NGRAM_LENGTH = 4
_DIMENSION_BITS = 16
_DIMENSIONS = 1 << _DIMENSION_BITS
# An odd number near 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)
_TEXTS_PER_CENTROID = 25
_MAX_ITERATIONS = 10
_LETTER_PATTERN = r"\p{L}"
_CENTROID_SCHEMA = "lang STRING, cluster BIGINT, grams ARRAY<INT>, weights ARRAY<FLOAT>, usual ARRAY<DOUBLE>"

# The (indices, values) of a vector's non-zero entries.
SparseVector = tuple[np.ndarray, np.ndarray]


def _count_ngrams(chunks: Iterable[pa.RecordBatch]) -> Iterator[SparseVector]:
    """Count each text's character 1- to 4-grams, after lowercasing and collapsing whitespace."""
    for chunk in chunks:
        code_points, bounds = normalize_code_points(chunk["text"])
        code_points[code_points == DIGIT] = SPACE
        code_points = np.insert(code_points, bounds[:-1], SPACE)
        bounds = bounds + np.arange(len(bounds))
        keep_mask = (code_points != SPACE) | np.roll(code_points != SPACE, 1)
        keep_mask[bounds[:-1]] = True
        for start, end in pairwise(bounds):
            text = code_points[start:end][keep_mask[start:end]]
            hashes = [text * _HASH_MULTIPLIER]
            for offset in range(1, _MAX_NGRAM_LENGTH):
                hashes.append((hashes[-1][:-1] ^ text[offset:]) * _HASH_MULTIPLIER)
            ngrams = np.sort(np.concatenate(hashes) >> (32 - _DIMENSION_BITS))
            runs = run_bounds(ngrams)
            yield ngrams[runs[:-1]], np.diff(runs)


def _tfidf_vectors(
    chunks: Iterable[pa.RecordBatch], idf: np.ndarray
) -> Iterator[SparseVector]:
    for ngrams, counts in _count_ngrams(chunks):
        weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(ngrams)
        yield ngrams, weights / np.linalg.norm(weights)


def _cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    ngrams, weights = vector
    return weights @ centroids.take(ngrams, axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """The IDF weight of each n-gram and a materialized table of ``centroids``.

    Each centroid has a ``lang``, non-zero indices (``grams``) and values (``weights``), and a
    zero-based ``number`` ordered by language. ``usual[k]`` is the median cosine similarity of that
    language's texts with 2 ** k distinct n-grams.
    """

    idf: np.ndarray
    centroids: DataFrame


def _inverse_document_frequencies(texts: DataFrame, n_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> Iterator[Columns]:
        doc_freqs = np.zeros(_DIMENSIONS, np.int64)
        for ngrams, _ in _count_ngrams(chunk_by_text_size(batches)):
            doc_freqs[ngrams] += 1
        yield {"gram": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}

    partial_counts = map_batches(
        texts.select("text"), count_doc_freqs, "gram INT, holders BIGINT"
    )
    ngrams, totals = partial_counts.groupBy("gram").sum("holders").toArrow().columns
    doc_freqs = np.zeros(_DIMENSIONS)
    doc_freqs[ngrams.to_numpy()] = totals.to_numpy()
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)


def _cluster_sums(vectors: list[SparseVector], clusters: np.ndarray) -> np.ndarray:
    sums = np.zeros((clusters.max() + 1, _DIMENSIONS), np.float32)
    for (ngrams, weights), cluster in zip(vectors, clusters):
        sums[cluster][ngrams] += weights
    return np.ascontiguousarray(sums.T)


def _spherical_k_means(
    vectors: list[SparseVector], n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit centroids as columns, and each vector's leave-one-out cosine to its cluster."""
    next_clusters = np.arange(len(vectors)) % n_clusters
    for _ in range(_MAX_ITERATIONS):
        clusters = next_clusters
        sums = _cluster_sums(vectors, clusters)
        norms = np.linalg.norm(sums, axis=0)
        dot_products = np.array(
            [_cosine_similarities(vector, sums) for vector in vectors]
        )
        # Exclude each vector from its own cluster's sum, or it would never be reassigned.
        is_member = clusters[:, None] == np.arange(len(norms))
        leave_one_out_norms = np.sqrt(
            np.maximum(norms**2 - is_member * (2 * dot_products - 1), 1e-3)
        )
        cosines = (dot_products - is_member) / leave_one_out_norms
        next_clusters = np.unique(cosines.argmax(axis=1), return_inverse=True)[1]
        if np.array_equal(next_clusters, clusters):
            break
    return sums / norms, cosines.max(axis=1)


def _fit_language_centroids(
    idf: np.ndarray, max_centroids: int, sample: pa.Table
) -> pa.Table:
    vectors = list(
        _tfidf_vectors(chunk_by_text_size(sample.sort_by("draw").to_batches()), idf)
    )
    n_clusters = min(max_centroids, len(vectors) // _TEXTS_PER_CENTROID + 1)
    centroids, cosines = _spherical_k_means(vectors, n_clusters)
    bands = np.rint(np.log2([len(ngrams) for ngrams, _ in vectors]))
    seen_bands = np.unique(bands)
    medians = [np.median(cosines[bands == band]) for band in seen_bands]
    # Below the shortest sampled length, scale the expected cosine by the square root of the length.
    all_bands = np.arange(_DIMENSION_BITS + 1)
    expected_scores = np.interp(all_bands, seen_bands, medians) * 2 ** np.minimum(
        (all_bands - seen_bands[0]) / 2, 0
    )
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], len(centroids.T)),
            "cluster": np.arange(len(centroids.T)),
            "grams": [
                np.flatnonzero(centroid).astype(np.int32) for centroid in centroids.T
            ],
            "weights": [centroid[centroid != 0] for centroid in centroids.T],
            "usual": [expected_scores] * len(centroids.T),
        }
    )


@staged
def _sample_limits(drawn: DataFrame, most_texts: int, most_bytes: int) -> DataFrame:
    """Return each language's row count (``rows``) and inclusive sampling cutoff (``last_draw``)."""
    text_bytes = F.max(octet_length("text")).alias("bytes")
    distinct_texts = stage(
        drawn.groupBy("lang", "draw").agg(count("*").alias("copies"), text_bytes)
    )
    # Oversample by 2x: enough texts to fill the sample, but few enough to sort in a single task.
    sample_fraction = greatest(2 * most_texts / count("*"), F.min("draw")).alias(
        "reach"
    )
    language_stats = distinct_texts.groupBy("lang").agg(
        F.sum("copies").alias("rows"), sample_fraction
    )
    window = Window.partitionBy("lang").orderBy("draw")
    bytes_before = F.sum("bytes").over(window) - col("bytes")
    within_limits = (row_number().over(window) <= most_texts) & (
        bytes_before < most_bytes
    )
    return (
        salted_join(distinct_texts, language_stats, ["lang"])
        .filter(col("draw") <= col("reach"))
        .withColumn("has_room", within_limits)
        .filter("has_room")
        .groupBy("lang", "rows")
        .agg(F.max("draw").alias("last_draw"))
    )


def fit_language_model(
    labelled: DataFrame,
    centroids: int = CENTROIDS,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    sample_bytes: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Fit a model on the (text, lang) rows that have a language label and at least one letter.

    Document frequencies are computed over all such rows. Each language's centroids are fitted in a
    single task on a hash-based sample of distinct, untruncated texts. Sampling stops once it
    reaches ``sample_per_language`` texts or ``sample_bytes`` bytes.
    """
    texts = (
        select_texts(labelled, "lang")
        .drop("doc_id")
        .dropna()
        .filter(col("text").rlike(_LETTER_PATTERN))
    )
    drawn = texts.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1) / 2.0**63)
    limits = _sample_limits(drawn, sample_per_language, sample_bytes)
    idf = _inverse_document_frequencies(
        texts, limits.agg(F.sum("rows")).first()[0] or 0
    )

    sampled = salted_join(drawn, limits, ["lang"]).filter(
        col("draw") <= col("last_draw")
    )
    fitted = (
        sampled.select(drawn.columns)
        .distinct()
        .groupBy("lang")
        .applyInArrow(
            lambda sample: _fit_language_centroids(idf, centroids, sample),
            _CENTROID_SCHEMA,
        )
    )
    numbered = with_cumulative_offsets(
        stage(fitted), ["lang", "cluster"], lit(1), "number"
    )
    return LanguageModel(idf, stage(numbered))


class _NearestCentroidClassifier:
    """Finds the nearest centroid in a batch, stored as the columns of a dense matrix."""

    def __init__(self, idf: np.ndarray, centroids: pa.Table) -> None:
        self._idf = idf
        self._languages, self._usual = (
            centroids[name].to_pylist() for name in ("lang", "usual")
        )
        ngrams, bounds = from_lists(centroids["grams"].combine_chunks())
        weights, _ = from_lists(centroids["weights"].combine_chunks())
        self._matrix = np.zeros((_DIMENSIONS, len(centroids)), np.float32)
        self._matrix[ngrams, parent_indices(np.diff(bounds))] = weights

    def _nearest(
        self, vector: SparseVector, has_letter: bool
    ) -> tuple[str, float, float]:
        if not (has_letter and self._languages):
            return UNDETERMINED, 0.0, 1.0
        ngrams, weights = vector
        # Accumulate in float64, then round, so identical centroids tie regardless of column position.
        cosines = _cosine_similarities(
            (ngrams, weights.astype(np.float64)), self._matrix
        ).astype(np.float32)
        best = np.minimum(cosines, 1, out=cosines).argmax()
        expected_score = np.interp(
            np.log2(len(ngrams)), np.arange(_DIMENSION_BITS + 1), self._usual[best]
        )
        return self._languages[best], float(cosines[best]), expected_score

    def classify(self, chunk: pa.RecordBatch) -> Columns:
        """Return each text's nearest language, its score, and the expected score for its length."""
        vectors = _tfidf_vectors([chunk], self._idf)
        predictions = zip(*map(self._nearest, vectors, chunk["has_letter"].to_pylist()))
        key_columns = {name: chunk[name] for name in ("doc_id", "text_key")}
        return key_columns | dict(zip(("nearest", "score", "usual"), predictions))


def _classify_texts(texts: DataFrame, broadcast_model: Broadcast) -> DataFrame:
    def classify(batches: Batches) -> Iterator[Columns]:
        return map(
            _NearestCentroidClassifier(*broadcast_model.value).classify,
            chunk_by_text_size(batches),
        )

    prediction_schema = "nearest STRING, score DOUBLE, usual DOUBLE"
    return map_batches(
        texts, classify, f"doc_id BIGINT, text_key BIGINT, {prediction_schema}"
    )


def _find_nearest_centroids(
    texts: DataFrame, model: LanguageModel, per_pass: int
) -> DataFrame:
    """Scan the texts once per batch of ``per_pass`` centroids and keep each text's best match."""

    def broadcast_centroids(start: int) -> Broadcast:
        batch = model.centroids.filter(
            col("number").between(start, start + per_pass - 1)
        )
        sorted_batch = batch.toArrow().sort_by("number")
        return texts.sparkSession.sparkContext.broadcast((model.idf, sorted_batch))

    n_centroids = model.centroids.count()
    pass_results = []
    if n_centroids <= per_pass:
        return _classify_texts(texts, broadcast_centroids(0))
    for broadcast_model in map(broadcast_centroids, range(0, n_centroids, per_pass)):
        pass_results.append(stage(_classify_texts(texts, broadcast_model)))
        broadcast_model.destroy()
    best_matches = first_per_key(
        stack(pass_results).drop("doc_id"), ["text_key"], [desc("score"), "nearest"]
    )
    return lookup_join(
        pass_results[0].select("doc_id", "text_key"), best_matches, ["text_key"]
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    slack: float = 0.5,
    centroids_per_pass: int = CENTROIDS_PER_PASS,
) -> DataFrame:
    """Return doc_id, nearest, score, rejected and language for every row, using only its text.

    ``score`` is the cosine similarity to the nearest centroid and ``nearest`` is that centroid's
    language, with ties broken by sort order. A text is ``rejected`` if its score is at most
    (1 - ``slack``) times the expected score. ``language`` is "und" for rejected texts and
    ``nearest`` otherwise. Null texts, texts without letters, and all texts under an empty model are
    rejected, with nearest "und" and score 0. Duplicate rows and null ids are preserved.

    ``centroids_per_pass`` limits the size of each broadcast and does not affect the results.
    """
    derived_columns = {
        "has_letter": col("text").rlike(_LETTER_PATTERN),
        "text_key": xxhash64("text"),
    }
    predictions = _find_nearest_centroids(
        select_texts(docs).withColumns(derived_columns), model, centroids_per_pass
    )
    rejected = (col("score") <= (1 - slack) * col("usual")).alias("rejected")
    language = when(rejected, UNDETERMINED).otherwise(col("nearest")).alias("language")
    return predictions.select("doc_id", "nearest", "score", rejected, language)
