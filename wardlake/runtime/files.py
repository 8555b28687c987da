"""File and directory operations for any Hadoop-compatible file system.

Output is committed by renaming a completed directory, so the file system must support atomic
directory renames. Streaming checkpoints have the same requirement.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute path if it is on a local or mounted file system, otherwise None."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def _to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )


def _extract_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    """Fetch the paths of a ``FileStatus`` array in bulk to avoid per-entry Py4J calls."""
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return _to_scala_seq(spark, paths).mkString("\0").split("\0")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, listing only the directories it traverses."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return _extract_paths(spark, fs.globStatus(hadoop_path))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else None
    return [path.rpartition("/")[2] for path in _extract_paths(spark, statuses)]


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def list_numbered_folders(
    spark: SparkSession, parent: str, prefix: str
) -> dict[int, str]:
    """Return the ``<prefix><number>`` paths in ``parent``, keyed by number in ascending order."""
    names = names_in(spark, parent)
    matches = (re.fullmatch(f"{re.escape(prefix)}(-?[0-9]+)", name) for name in names)
    numbered_names = [(int(match[1]), match[0]) for match in matches if match]
    return {number: f"{parent}/{name}" for number, name in sorted(numbered_names)}


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, without moving the list through Python.

    This includes zero-byte files, for which readers produce no rows.
    """
    spark = df.sparkSession
    paths = _to_scala_seq(spark, df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def move_folder_contents(spark: SparkSession, folder: str, target: str) -> None:
    """Move a directory's entries into ``target``, creating it if needed."""
    if not exists(spark, target):
        rename(spark, folder, target)
    for name in names_in(spark, folder):
        rename(spark, f"{folder}/{name}", f"{target}/{name}")


class ManagedFolder:
    """A randomly named directory owned by this run. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self._path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        """The directory's current path."""
        return self._path

    def move_to(self, target: str) -> None:
        """Rename the directory to ``target``, which must not exist."""
        rename(self._spark, self._path, target)
        self._path = target

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.deleteOnExit(hadoop_path)


@contextmanager
def publish(spark: SparkSession, parent: str, name: str) -> Iterator[ManagedFolder]:
    """Yield a hidden staging directory that is renamed to ``parent/name`` if the block succeeds.

    The commit is atomic, so readers never see partial output, even if the job is interrupted.
    """
    staging_dir = ManagedFolder(spark, parent, "_draft")
    try:
        yield staging_dir
        staging_dir.move_to(f"{parent}/{name}")
    except Exception:
        staging_dir.remove()
        raise
