"""Exact round-trip tests for tokenization, the rANS codec and the token archive."""

import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    numbered,
    generate_text,
)
from tests.support.tables import assert_rows_equal, table, to_tuples
from wardlake.llm.rans import CorruptBlockError, RansCodec, scale_counts
from wardlake.llm.token_archive import read_archive, write_archive
from wardlake.llm.tokens import Vocabulary, default_vocabulary_path

TEXT_FRAGMENTS = [
    *" \n\t\r.,!'#<|>(-[\"7",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "É",
    "漢",
    "😀",
    "é",
]
TEXT_FRAGMENTS += [" ", " ", "　", " ", "×", "ł", "\x85", "\x1c", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_for_any_whitespace(spark, name):
    rng = random.Random(9)
    path = str(Path(default_vocabulary_path()).with_name(name))
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(20_000)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    encoded = pa.concat_batches(
        list(Vocabulary(spark, path, end_id=7).encode(iter([batch])))
    )
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encoded["ids"].to_pylist() == [[*encoding.ids, 7] for encoding in expected]


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 10_000, 1_200_003])
def test_block_round_trips_and_compresses_to_near_entropy(count):
    ids = np.random.default_rng(count).zipf(1.3, count) % 70_000
    counts = np.bincount(ids, minlength=70_000)
    codec = RansCodec(scale_counts(counts))
    block = codec.encode(ids)
    assert np.array_equal(codec.decode(block), ids)
    start, stop = count // 2, count - count // 9
    assert np.array_equal(codec.decode(block, start, stop), ids[start:stop])
    entropy_bytes = -np.log2(counts[ids] / max(count, 1)).sum() / 8
    assert len(block) <= 1.07 * entropy_bytes + 64


def test_single_symbol_codec_round_trips_and_rejects_other_ids():
    codec = RansCodec(scale_counts(np.array([0, 0, 5])))
    assert codec.decode(codec.encode(np.full(1000, 2))).tolist() == [2] * 1000
    with pytest.raises(ValueError, match="missing"):
        codec.encode(np.array([1]))


def test_decode_detects_corruption_and_mismatched_frequency_table():
    codec = RansCodec(scale_counts(np.array([5, 3, 1])))
    block = codec.encode(np.arange(600) % 3)
    # Deliberately corrupt the block by flipping one bit at each byte offset.
    flipped = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [*flipped, block[:-1], b""]:
        with pytest.raises(CorruptBlockError):
            codec.decode(corrupt_block)
    with pytest.raises(CorruptBlockError, match="frequency table"):
        RansCodec(scale_counts(np.array([1, 3, 5]))).decode(block)


def test_archive_stores_all_documents_in_id_order(
    large_spark, vocabulary, ids_of, tmp_path
):
    rng = random.Random(10)
    path = str(tmp_path / "archive")
    texts = numbered(
        rng,
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(rng, rng.randint(1, 30)) for _ in range(150)),
        ],
    )
    write_archive(
        create_documents_df(large_spark, texts), vocabulary, path, block_tokens=2000
    )

    ids = {doc_id: np.array(ids_of(texts[doc_id]), "<u4") for doc_id in sorted(texts)}
    offsets = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, offset, len(tokens), tokens.tobytes())
        for (doc_id, tokens), offset in zip(ids.items(), offsets)
    ]
    assert_rows_equal(read_archive(large_spark, path), expected)
    for min_id, max_id in [(40, 130), (41, 42)]:
        expected_in_range = [row for row in expected if min_id <= row[0] <= max_id]
        assert_rows_equal(
            read_archive(large_spark, path, (min_id, max_id)), expected_in_range
        )

    parts = sorted(Path(path, "blocks").glob("part-*"))
    blocks = [
        doc_ids
        for part in parts
        for doc_ids in pq.read_table(part)["doc_ids"].to_pylist()
    ]
    assert len(blocks) > 10 and sum(blocks, []) == sorted(texts)
    with pytest.raises(FileExistsError):
        write_archive(create_documents_df(large_spark, texts), vocabulary, path)


def test_archive_keeps_duplicate_rows_and_sorts_null_ids_first(
    spark, vocabulary, tmp_path
):
    docs_df = table(
        spark, "doc_id BIGINT, text STRING", [(5, "a"), (None, "a b"), (5, "a")]
    )
    write_archive(docs_df, vocabulary, str(tmp_path / "archive"))
    archive_df = read_archive(spark, str(tmp_path / "archive")).drop("ids")
    assert_rows_equal(archive_df, [(None, 0, 3), (5, 3, 2), (5, 5, 2)])


def test_reading_corrupt_archive_fails_checksum(spark, vocabulary, tmp_path):
    write_archive(
        create_documents_df(spark, {1: "some words"}),
        vocabulary,
        str(tmp_path / "archive"),
    )
    for part in tmp_path.glob("archive/blocks/part-*"):
        blocks = pq.read_table(part)
        # Deliberately truncate the payload.
        truncated = [
            row | {"payload": row["payload"][:-1]} for row in blocks.to_pylist()
        ]
        pq.write_table(pa.Table.from_pylist(truncated, blocks.schema), part)
        part.with_name(f".{part.name}.crc").unlink()
    with pytest.raises(PythonException, match="checksum"):
        to_tuples(read_archive(spark, str(tmp_path / "archive")))
