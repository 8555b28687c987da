"""PCA whitening: transforming embeddings so their components are uncorrelated with unit variance.

Each task computes the centered moments of its own vectors, and these are merged by tree aggregation
(Chan, Golub and LeVeque, 1983), so no vector is shuffled and a large common offset does not reduce
precision. Only the merged moments reach the driver, where :mod:`wardlake.llm.qdwh` decomposes the
covariance matrix into principal components. These are broadcast and applied without a shuffle.

A vector is *valid* if it is not null and all its entries are finite numbers.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, forall, size, struct

from wardlake.functions.columns import ColumnOrName, as_column
from wardlake.llm.batches import Batches, Columns, map_batches
from wardlake.llm.qdwh import leading_eigenpairs
from wardlake.llm.ragged import counts_to_bounds
from wardlake.runtime.session import get_shuffle_partitions

# At this size, the covariance matrix and a model with all components each take 134 MB.
MAX_DIMENSIONS = 4096

_MERGE_FAN_IN = 64
# Variance up to this fraction of the total is indistinguishable from rounding error.
_NOISE_TOLERANCE = 1e-13
_MOMENTS_SCHEMA = "count BIGINT, mean BINARY, scatter BINARY"


class Moments(NamedTuple):
    """The count, mean and scatter matrix (summed outer products of deviations) of some vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix (divided by the count)."""
        return self.scatter / max(self.count, 1)


@dataclass(frozen=True)
class WhiteningModel:
    """The principal ``components`` of ``count`` vectors, as unit columns by descending variance."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The fraction of the total variance explained by each component."""
        return self.variances / self.total_variance


def is_valid_vector(vector: ColumnOrName) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN entries."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < np.inf).eqNullSafe(True)


def _extract_valid_vectors(
    vectors: pa.ListArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid vectors of length ``dimensions`` as a matrix, and their row mask."""
    is_valid = vectors.value_lengths().fill_null(-1).to_numpy() == dimensions
    values = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = values.astype(np.float64).reshape(is_valid.sum(), dimensions)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return matrix[is_finite], is_valid


def _compute_moments(matrix: np.ndarray) -> Moments:
    # Shift by the first vector so that a constant dimension has exactly zero variance.
    shifted = matrix - matrix[0]
    centered = shifted - shifted.mean(axis=0)
    return Moments(len(matrix), matrix[0] + shifted.mean(axis=0), centered.T @ centered)


def _merge_moments(one: Moments, other: Moments) -> Moments:
    count = one.count + other.count
    delta = other.mean - one.mean
    between_scatter = np.outer(delta, delta) * (one.count * other.count / count)
    mean = one.mean + delta * (other.count / count)
    return Moments(count, mean, one.scatter + other.scatter + between_scatter)


def _merge_and_serialize_moments(
    partial_moments: Iterator[Moments],
) -> Iterator[Columns]:
    if first := next(partial_moments, None):
        count, mean, scatter = reduce(_merge_moments, partial_moments, first)
        yield {
            "count": [count],
            "mean": [mean.tobytes()],
            "scatter": [scatter.tobytes()],
        }


def _deserialize_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[Moments]:
    for batch in batches:
        for count, mean, scatter in zip(
            batch["count"], batch["mean"], batch["scatter"]
        ):
            mean = np.frombuffer(mean.as_buffer())
            scatter = np.frombuffer(scatter.as_buffer())
            yield Moments(count.as_py(), mean, scatter.reshape(len(mean), len(mean)))


def compute_vector_moments(
    df: DataFrame, vector: ColumnOrName, dimensions: int
) -> Moments:
    """Compute the moments of all valid vectors of length ``dimensions`` in a single pass."""

    def aggregate_partition(batches: Batches) -> Iterator[Columns]:
        matrices = (
            _extract_valid_vectors(batch["vector"], dimensions)[0] for batch in batches
        )
        return _merge_and_serialize_moments(
            _compute_moments(matrix) for matrix in matrices if len(matrix)
        )

    def merge_partials(batches: Batches) -> Iterator[Columns]:
        return _merge_and_serialize_moments(_deserialize_moments(batches))

    partials = map_batches(
        df.select(as_column(vector).alias("vector")),
        aggregate_partition,
        _MOMENTS_SCHEMA,
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    while (num_partitions := num_partitions // _MERGE_FAN_IN) > 1:
        partials = map_batches(
            partials.repartition(num_partitions), merge_partials, _MOMENTS_SCHEMA
        )
    merged = map_batches(
        partials.repartition(1), merge_partials, _MOMENTS_SCHEMA
    ).toArrow()
    empty_moments = Moments(0, np.zeros(dimensions), np.zeros((dimensions, dimensions)))
    return next(_deserialize_moments(merged.to_batches()), empty_moments)


def infer_dimensions(df: DataFrame, vector: ColumnOrName) -> int:
    """Return the most frequent nonzero length of the valid vectors, preferring the larger on ties."""
    lengths = df.filter(is_valid_vector(vector)).select(size(vector).alias("length"))
    counts = lengths.filter(col("length") > 0).groupBy("length").count()
    return counts.agg(F.max(struct("count", "length"))["length"]).first()[0] or 0


def fit_whitening(
    df: DataFrame,
    vector: ColumnOrName = "embedding",
    components: int | None = None,
    dimensions: int | None = None,
    max_dimensions: int = MAX_DIMENSIONS,
) -> WhiteningModel:
    """Fit the top ``components`` principal components (default: all) of a table's valid vectors.

    Rows are not deduplicated. Vectors whose length is not ``dimensions`` are ignored; if it is
    omitted, :func:`infer_dimensions` determines it in an extra pass. Zero-variance directions are
    dropped, so an empty table or one of identical vectors has no components. Components of equal
    variance form an arbitrary orthonormal basis of their subspace. ``max_dimensions`` bounds what
    the driver holds and broadcasts, regardless of row count. Exceeding it raises a ValueError, as
    does a variance that overflows a double.
    """
    if dimensions is None:
        dimensions = infer_dimensions(df, vector)
    if dimensions > max_dimensions:
        raise ValueError(f"{dimensions} dimensions are more than max_dimensions allows")
    moments = compute_vector_moments(df, vector, dimensions)
    total_variance = float(np.trace(moments.covariance))
    if not np.isfinite(total_variance):
        raise ValueError("the vectors' variance is too large for a double")
    variances, axes = leading_eigenpairs(moments.covariance, components)
    has_variance = variances > _NOISE_TOLERANCE * total_variance
    return WhiteningModel(
        moments.count,
        moments.mean,
        axes[:, has_variance],
        variances[has_variance],
        total_variance,
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    vector: ColumnOrName = "embedding",
    output: str = "whitened",
) -> DataFrame:
    """Add a column with each vector projected onto the components and scaled to unit variance.

    The result is null for a vector that is invalid or whose length differs from the model's. All
    rows and columns are preserved, except that an existing ``output`` column is replaced.
    """
    whitening_matrix = model.components / np.sqrt(model.variances)
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (model.mean, whitening_matrix)
    )

    @arrow_udf("array<double>")
    def project_vectors(vectors: pa.Array) -> pa.Array:
        mean, projection = broadcast_params.value
        matrix, is_valid = _extract_valid_vectors(vectors, len(mean))
        bounds = pa.array(counts_to_bounds(is_valid * projection.shape[1]), pa.int32())
        values = ((matrix - mean) @ projection).ravel()
        return pa.ListArray.from_arrays(bounds, values, mask=pa.array(~is_valid))

    return df.withColumn(output, project_vectors(vector))


def identity_error(
    whitened_df: DataFrame, model: WhiteningModel, vector: str = "whitened"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    On the training data, this measures the model's rounding error. On new data, it measures
    distribution drift.
    """
    num_components = len(model.variances)
    covariance = compute_vector_moments(whitened_df, vector, num_components).covariance
    return float(np.abs(covariance - np.eye(num_components)).max(initial=0))
