"""Tokenization of whole documents using a vocabulary file from the ``tokenizers`` library."""

import codecs
import json
import os
import string
from array import array
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardlake.llm.batches import Batches, coalesce_batches, chunk_by_text_size
from wardlake.llm.ragged import counts_to_bounds, from_strings, to_lists, to_strings
from wardlake.llm.words import SPACE, is_space

END_ID = 2
ID_TYPE = np.dtype("<u4")

# Target minimum size of the batches within which words are deduplicated before encoding.
_SHARED_TEXT_BYTES = 1 << 25

_PLAIN_WORD_PATTERN = r"\A ?\p{L}+\z"
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# Lead bytes of characters that are never whitespace and never start a special token.
_VISIBLE_BYTES = (
    _ALPHANUMERIC + b'"#(*-[|' + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)
# Lead bytes of accented Latin letters, and continuation bytes of the two symbols in that range.
_LATIN_LEAD_BYTES = bytes(range(0xC3, 0xCA))
_LATIN_SYMBOL_BYTES = "×÷".encode()[1::2]
_CLOSING_PUNCTUATION = b"!#$%&)*,.:;?"


def default_vocabulary_path() -> str:
    """Return the path of the byte-level vocabulary in the TOKENIZER_DIR directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _is_in(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    lookup_table = bytes(byte in byte_values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _mark_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where the byte-level pre-tokenizer splits regardless of context."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = is_space(data[:-1]) & _is_in(data[1:], _VISIBLE_BYTES)
    is_split[1:-1] |= is_split[:-2] & (data[:-1] != SPACE)
    ends_word = _is_in(data, _ALPHANUMERIC)
    ends_word = ends_word | np.roll(_is_in(data, _LATIN_LEAD_BYTES), 1) & ~_is_in(
        data, _LATIN_SYMBOL_BYTES
    )
    is_split[1:-1] |= ends_word[:-1] & _is_in(data[1:], _CLOSING_PUNCTUATION)
    return is_split


def _can_cut(tokenizer_json: str) -> bool:
    """Return whether splitting a text at safe split points leaves its token ids unchanged."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            token["content"].startswith("<")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            and not _mark_safe_split_points(
                np.frombuffer(f"{token['content']}a".encode(), np.uint8)
            ).any()
            for token in config["added_tokens"]
        )
    )


def _byte_symbols() -> str:
    """Return the byte-level symbol of each byte: itself if printable, else a code point from 256."""
    alphabet = set(ByteLevel.alphabet())
    extra_code_points = count(256)
    return "".join(
        chr(byte if chr(byte) in alphabet else next(extra_code_points))
        for byte in range(256)
    )


def _encode_pieces(
    tokenizer: Tokenizer, pieces: pa.Array, is_byte_level: bool
) -> pa.Array:
    """Return each piece's token ids as bytes. Plain byte-level words skip pre-tokenization."""
    symbols = _byte_symbols()
    tokenize_word = tokenizer.model.tokenize
    data, bounds = from_strings(pieces)
    byte_level_text = codecs.charmap_decode(data, "strict", symbols)[0]
    plain_word_mask = pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    ids, offsets = array("I"), array("q", [0])
    for (start, end), is_plain_word in zip(
        pairwise(bounds.tolist()), plain_word_mask.tolist()
    ):
        if is_plain_word and is_byte_level:
            ids.fromlist(
                [token.id for token in tokenize_word(byte_level_text[start:end])]
            )
        else:
            piece = str(data[start:end], "utf-8")
            ids.fromlist(tokenizer.encode(piece, add_special_tokens=False).ids)
        offsets.append(len(ids))
    return to_strings(
        np.array(ids, ID_TYPE), ID_TYPE.itemsize * np.array(offsets), pa.binary()
    )


class Vocabulary:
    """A tokenizer that is loaded on the driver and broadcast to the executors.

    A document is encoded without adding special tokens, then terminated with ``end_id``. Most words
    repeat, so when the tokenizer allows it, each distinct word is encoded only once per batch.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ) -> None:
        tokenizer_json = Path(path or default_vocabulary_path()).read_text("utf-8")
        self.end_id = end_id
        self.size = 1 + max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self._can_cut = _can_cut(tokenizer_json)
        self._definition = spark.sparkContext.broadcast(tokenizer_json)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pieces, and return the pieces with each text's bounds among them."""
        data, text_bounds = from_strings(texts)
        is_split = _mark_safe_split_points(data) & self._can_cut
        # The byte after a text's last byte belongs to the next text, so it must not cause a split.
        is_split[text_bounds - 1] = False
        is_split[text_bounds] = True
        split_points = np.flatnonzero(is_split)
        return to_strings(data, split_points), np.searchsorted(
            split_points, text_bounds
        )

    def encode(self, batches: Batches) -> Batches:
        """Tokenize a partition's (doc_id, text) rows into (doc_id, ids) rows, preserving order."""
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in coalesce_batches(batches, _SHARED_TEXT_BYTES):
            chunks = list(chunk_by_text_size([batch]))
            pieces, bounds_per_chunk = zip(
                *(self._cut(chunk["text"]) for chunk in chunks)
            )
            dict_array = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
            encoded = _encode_pieces(tokenizer, dict_array.dictionary, self._can_cut)
            offset = 0
            for chunk, piece_bounds in zip(chunks, bounds_per_chunk):
                data, byte_bounds = from_strings(
                    encoded.take(dict_array.indices[offset : offset + piece_bounds[-1]])
                )
                offset += piece_bounds[-1]
                token_bounds = byte_bounds[piece_bounds] // ID_TYPE.itemsize
                ids = np.insert(data.view(ID_TYPE), token_bounds[1:], self.end_id)
                id_lists = to_lists(ids, counts_to_bounds(np.diff(token_bounds) + 1))
                yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": id_lists})
