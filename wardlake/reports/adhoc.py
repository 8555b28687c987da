"""Ad hoc SQL queries on the stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register each table as a temp view under its name and run a Spark SQL statement.

    Spark binds the ``:name`` parameters instead of interpolating them into the query, so a value
    taken from an attacker's request cannot cause SQL injection.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))
