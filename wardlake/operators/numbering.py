"""Per-key row numbering for presorted data, without reshuffling the rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from wardlake.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def add_row_number_presorted(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add a 1-based row number per non-null key. ``df`` must be a checkpoint sorted by ``key``."""

    def number_partition_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_key, last_row_number = None, 0
        for batch in filter(len, batches):
            run_ends = pc.run_end_encode(batch[key]).run_ends.to_numpy()
            run_starts = np.append(0, run_ends[:-1])
            row_numbers = np.arange(1, len(batch) + 1) - np.repeat(
                run_starts, run_ends - run_starts
            )
            if batch[key][0].as_py() == last_key:
                row_numbers[: run_ends[0]] += last_row_number
            last_key = batch[key][-1].as_py()
            last_row_number = row_numbers[-1]
            yield batch.append_column(output_col, pa.array(row_numbers))

    with_partition_id = df.withColumn("_task", spark_partition_id())
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("_task")) - col(
        "count"
    )
    offsets = (
        with_partition_id.groupBy(key, "_task")
        .count()
        .select(key, "_task", offset.alias("_before"))
    )
    # Only a partition's first key can continue from an earlier partition, so the broadcast is small.
    nonzero_offsets = broadcast(offsets.filter(col("_before") > 0))
    numbered = with_partition_id.mapInArrow(
        number_partition_rows,
        f"{with_partition_id.schema.toDDL()}, {output_col} BIGINT",
    )
    row_number = col(output_col) + coalesce("_before", lit(0))
    joined = numbered.join(nonzero_offsets, [key, "_task"], "left")
    return joined.select(*df.columns, row_number.alias(output_col))
