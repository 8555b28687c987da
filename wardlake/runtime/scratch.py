"""Intermediate tables written to the cluster's shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardlake.runtime.files import ManagedFolder

_current_scope: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlake-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def write_scratch_folder(spark: SparkSession, write_fn: Callable[[str], object]) -> str:
    """Call ``write_fn`` with a new scratch path accessible to all executors, and return the path.

    The directory is deleted when the enclosing :func:`scratch_scope` exits, or on application exit
    if there is no active scope.
    """
    scope = _current_scope.get()
    scratch_dir = ManagedFolder(
        spark, scope.path if scope else get_shared_folder(spark), "scratch"
    )
    write_fn(scratch_dir.path)
    if scope is None:
        scratch_dir.remove_on_exit()
    return scratch_dir.path


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to Parquet with :func:`write_scratch_folder` and read the result back.

    This truncates the lineage, snapshots the data against later changes to its sources and, unlike
    a checkpoint, gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = write_scratch_folder(spark, rows.write.partitionBy(*partition_by).parquet)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_preserving_order(rows: DataFrame) -> DataFrame:
    """Lazily checkpoint ``rows`` to the shared directory, preserving partitioning and order."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint(eager=False)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running jobs don't accumulate them."""
    scope_dir = ManagedFolder(spark, get_shared_folder(spark), "scratch")
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        scope_dir.remove()
