"""Persistence for fitted whitening models, so later jobs can project into the same vector space.

A model is stored as a Parquet table. Row 0 holds the mean and the total variance, and each later
row holds a component's unit vector and variance. Every row has the ``count`` of training vectors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from wardlake.llm.whitening import WhiteningModel


def write_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save a model losslessly to a directory that must not already exist."""
    vectors = [model.mean, *model.components.T]
    columns = {
        "component": range(len(vectors)),
        "count": [model.count] * len(vectors),
        "variance": np.append(model.total_variance, model.variances),
        "vector": pa.array(map(np.ascontiguousarray, vectors), pa.list_(pa.float64())),
    }
    spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(path)


def read_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model saved by :func:`write_whitening`."""
    table = spark.read.parquet(path).toArrow().sort_by("component")
    vectors = np.stack(table["vector"].to_numpy())
    variances = table["variance"].to_numpy()
    count = table["count"][0].as_py()
    total_variance = float(variances[0])
    return WhiteningModel(
        count, vectors[0], vectors[1:].T, variances[1:], total_variance
    )
