"""A compressed archive of a corpus's token ids, sorted by ascending doc_id.

An archive is a directory of three Parquet tables. Spark writes and commits them, so they work on
any file system and a lost executor leaves no partial file:

    frequencies  id, frequency: the frequency table used to encode all blocks
    blocks       block_no, first_doc_id, last_doc_id, doc_ids, lengths, and ``payload``: the token
                 ids of the block's whole documents in the format of :mod:`wardlake.llm.rans`
    starts       block_no, start: the token offset of each block
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrays_zip,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from wardlake.llm.batches import Batches, Columns, coalesce_batches, map_batches
from wardlake.llm.corpus import stage, select_texts
from wardlake.llm.ragged import (
    counts_to_bounds,
    from_lists,
    run_bounds,
    to_lists,
    to_strings,
)
from wardlake.llm.rans import RansCodec, scale_counts
from wardlake.llm.tokens import ID_TYPE, Vocabulary
from wardlake.operators.ordering import ROW_BITS, with_cumulative_offsets
from wardlake.runtime import files
from wardlake.runtime.scratch import scratch_scope

BLOCK_TOKENS = 1 << 19

_BLOCK_CONTENT_SCHEMA = "doc_ids ARRAY<BIGINT>, lengths ARRAY<INT>, payload BINARY"


def _stretches(batches: Batches, tokens: int) -> Batches:
    """Split batches at document boundaries into slices of roughly ``tokens`` token ids."""
    for docs in batches:
        bounds = run_bounds(docs["ids"].offsets.to_numpy()[1:] // tokens)
        yield from (docs[start:end] for start, end in pairwise(bounds))


def _build_raw_blocks(
    vocabulary: Vocabulary, tokens: int, batches: Batches
) -> Iterator[Columns]:
    """Pack whole documents into blocks using the smallest integer dtype, and count each token id."""
    for docs in coalesce_batches(
        _stretches(vocabulary.encode(batches), tokens), tokens * ID_TYPE.itemsize
    ):
        ids, bounds = from_lists(docs["ids"])
        counts = np.bincount(ids)
        distinct_ids = np.flatnonzero(counts)
        yield {
            "doc_ids": to_lists(docs["doc_id"], np.array([0, len(docs)])),
            "lengths": [np.diff(bounds).astype(np.int32)],
            "payload": [ids.astype(np.min_scalar_type(vocabulary.size - 1)).tobytes()],
            "present": [distinct_ids],
            "counts": [counts[distinct_ids]],
        }


def _frequencies(blocks: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute scaled token frequencies over all blocks, collecting at most one row per token id."""
    block_counts = blocks.select(inline(arrays_zip("present", "counts")))
    ids, totals = block_counts.groupBy("present").sum("counts").toArrow().columns
    counts = np.zeros(vocabulary.size, np.int64)
    counts[ids.to_numpy()] = totals.to_numpy()
    return scale_counts(counts)


def _encode_blocks(blocks: DataFrame, frequencies: np.ndarray) -> DataFrame:
    def encode(batches: Batches) -> Iterator[Columns]:
        codec = RansCodec(frequencies)
        id_type = np.min_scalar_type(len(frequencies) - 1)
        for batch in batches:
            raw_payloads = (
                np.frombuffer(ids.as_buffer(), id_type) for ids in batch["payload"]
            )
            columns = dict(zip(batch.column_names, batch.columns))
            yield columns | {"payload": [codec.encode(ids) for ids in raw_payloads]}

    doc_id_range = {
        "first_doc_id": array_min("doc_ids"),
        "last_doc_id": array_max("doc_ids"),
    }
    encoded = map_batches(
        blocks.drop("present", "counts"),
        encode,
        f"block_no BIGINT, {_BLOCK_CONTENT_SCHEMA}",
    )
    # Restore each block to the partition that numbered it, so file names sort in block order.
    partition_id = shiftright("block_no", ROW_BITS).cast("int")
    num_partitions = 1 + (blocks.agg(F.max(partition_id)).first()[0] or 0)
    return (
        encoded.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("block_no")
        .withColumns(doc_id_range)
    )


def write_archive(
    docs: DataFrame, vocabulary: Vocabulary, path: str, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Write every row's token ids to a new archive, published at ``path`` only once complete.

    A null or empty text is encoded as just the end id. Rows with duplicate doc_ids are all written,
    ordered by text hash, and null doc_ids come first. An empty table produces an empty archive.
    A block ends on a document boundary, once it has at least ``block_tokens`` ids or its task ends.
    """
    spark = docs.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    # The two extra sort keys avoid skew by spreading heavily duplicated rows across tasks.
    extra_keys = F.hash("text").alias("text_hash"), spark_partition_id().alias("task")
    sorted_docs = select_texts(docs, *extra_keys).orderBy("doc_id", "text_hash", "task")
    schema = f"{_BLOCK_CONTENT_SCHEMA}, present ARRAY<BIGINT>, counts ARRAY<BIGINT>"
    raw_blocks = map_batches(
        sorted_docs, partial(_build_raw_blocks, vocabulary, block_tokens), schema
    )

    with scratch_scope(spark), files.publish(spark, parent or ".", name) as staging:
        blocks = stage(raw_blocks.withColumn("block_no", monotonically_increasing_id()))
        frequencies = _frequencies(blocks, vocabulary)
        frequency_table = pa.table(
            {"id": np.arange(len(frequencies)), "frequency": frequencies}
        )
        spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
            f"{staging.path}/frequencies"
        )
        _encode_blocks(blocks, frequencies).write.parquet(
            f"{staging.path}/blocks", compression="none"
        )

        token_count = aggregate("counts", lit(0).cast("bigint"), lambda acc, x: acc + x)
        block_sizes = blocks.select("block_no", token_count.alias("tokens"))
        starts = with_cumulative_offsets(
            block_sizes, ["block_no"], col("tokens"), "start"
        ).drop("tokens")
        starts.write.parquet(f"{staging.path}/starts")


def _decode_blocks(
    frequencies: np.ndarray, doc_range: tuple[int, int] | None, batches: Batches
) -> Iterator[Columns]:
    codec = RansCodec(frequencies)
    for batch in batches:
        for doc_ids, lengths, payload, block_start in zip(*batch.columns):
            first, end = 0, len(doc_ids)
            if doc_range:
                first = end - pc.greater_equal(doc_ids.values, doc_range[0]).true_count
                end -= pc.greater(doc_ids.values, doc_range[1]).true_count
            bounds = counts_to_bounds(lengths.values.to_numpy())[
                first : max(first, end) + 1
            ]
            ids = codec.decode(payload.as_py(), bounds[0], bounds[-1])
            yield {
                "doc_id": doc_ids.values[first:end],
                "start": block_start.as_py() + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_strings(
                    ids, ID_TYPE.itemsize * (bounds - bounds[0]), pa.binary()
                ),
            }


def read_archive(
    spark: SparkSession, path: str, doc_range: tuple[int, int] | None = None
) -> DataFrame:
    """Decode an archive's blocks in parallel into doc_id, start, n_tokens and ids per document.

    ``start`` is the document's token offset in the archive, and ``ids`` holds its token ids as
    little-endian 32-bit integers. With ``doc_range``, an inclusive (min, max) range of doc_ids,
    only the segments containing those documents are decoded. A checksum mismatch fails the job.
    """
    frequency_table = spark.read.parquet(f"{path}/frequencies").toArrow().sort_by("id")
    blocks = spark.read.parquet(f"{path}/blocks")
    if doc_range:
        min_doc_id, max_doc_id = doc_range
        blocks = blocks.filter(
            (col("last_doc_id") >= min_doc_id) & (col("first_doc_id") <= max_doc_id)
        )
    blocks_with_offsets = blocks.join(spark.read.parquet(f"{path}/starts"), "block_no")
    return map_batches(
        blocks_with_offsets.select("doc_ids", "lengths", "payload", "start"),
        partial(_decode_blocks, frequency_table["frequency"].to_numpy(), doc_range),
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )
