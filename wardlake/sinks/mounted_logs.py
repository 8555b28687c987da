"""Direct writes of per-source logs to a mounted file system.

Without its native library, Hadoop spawns a ``chmod`` process for every local file and folder. With
one folder per source, that overhead takes many times longer than the rest of an export.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from wardlake.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield ``(source, chunk)`` pairs, concatenating each source's consecutive lines per batch."""
    for batch in batches:
        sources, lines = batch.columns
        runs = pc.run_end_encode(sources)
        grouped_lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], lines)
        chunks = pc.binary_join(grouped_lines, pa.scalar(b"", lines.type))
        yield from zip(runs.values.to_pylist(), chunks.to_pylist())


def write_mounted_logs(logs_df: DataFrame, folder: str) -> None:
    """Write sorted rows (src_ip, log_line) in the layout of Spark's partitioned text writer."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        for source, chunks in groupby(_stretches(batches), key=itemgetter(0)):
            source_folder = Path(folder, f"src_ip={source}")
            source_folder.mkdir(exist_ok=True)
            # All attempts of a task commit to the same file name, so retries don't duplicate lines.
            staging_path = source_folder / f"_attempt-{task_context.taskAttemptId()}"
            with staging_path.open("wb") as file:
                file.writelines(chunk for _, chunk in chunks)
            staging_path.replace(
                source_folder / f"part-{task_context.partitionId():05d}.txt"
            )
        yield from ()

    Path(folder).mkdir(parents=True)
    encoded_df = logs_df.select("src_ip", concat("log_line", lit("\n")).cast("binary"))
    encoded_df.mapInArrow(write_partition, "unused INT").write.format("noop").mode(
        "append"
    ).save()
