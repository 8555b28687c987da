"""Static range asymmetric numeral systems (rANS) with interleaved states (Duda 2013, Giesen 2014).

Token k of a block belongs to lane k mod lanes. Each lane has a 64-bit state, and all lanes share
one stream of 32-bit words, so each vectorized step encodes one token per lane. Block layout, with
all integers little-endian:

    header       "rANS", then uint32s: frequency table CRC, token count, lane count, segment size
    checkpoints  per segment: lane states, stream offset, CRC of the segment's tokens
    stream       the encoded words
    trailer      CRC of all preceding bytes

Each segment can be decoded independently from its checkpoint.
"""

import struct
import zlib

import numpy as np

_MAGIC = b"rANS"
_HEADER_FORMAT = "<4s4I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_TRAILER_BYTES = 4
_WORD_DTYPE = np.dtype("<u4")
_MIN_STATE = 1 << 31

_MAX_LANES = 2048
_SEGMENT_STEPS = 256
_MIN_PRECISION = 18


class CorruptBlockError(ValueError):
    """A block is damaged, or was coded with another frequency table."""


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale token counts to frequencies that sum to a power of two; nonzero counts stay nonzero."""
    is_present = counts > 0 if counts.any() else np.arange(len(counts)) == 0
    total = 1 << max(_MIN_PRECISION, int(is_present.sum()).bit_length() + 4)
    probabilities = counts / max(counts.sum(), 1)
    frequencies = is_present + (probabilities * (total - is_present.sum())).astype(
        np.int64
    )
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


def _crc_trailer(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_TRAILER_BYTES, "little")


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype([("states", "<i8", (num_lanes,)), ("place", "<u4"), ("crc", "<u4")])


class RansCodec:
    """Encodes and decodes blocks of token ids using a frequency table from :func:`scale_counts`."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies.astype(np.int64)
        self._firsts = np.cumsum(self._frequencies) - self._frequencies
        self._precision = int(self._frequencies.sum()).bit_length() - 1
        self._id_of_slot = np.repeat(np.arange(len(frequencies)), frequencies)
        self._table_crc = zlib.crc32(frequencies.astype(_WORD_DTYPE))

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode token ids into a block. Every id must have a nonzero frequency."""
        frequencies = self._frequencies.take(ids)
        cum_freqs = self._firsts.take(ids)
        if not frequencies.all():
            raise ValueError("an id is missing from the frequency table")
        num_lanes = min(len(ids) // _SEGMENT_STEPS + 1, _MAX_LANES)
        segment_size = num_lanes * _SEGMENT_STEPS
        checkpoints = np.zeros(
            -(-len(ids) // segment_size), _checkpoint_dtype(num_lanes)
        )
        all_states = np.full(num_lanes, _MIN_STATE)
        stream = []
        words_written = 0

        # Encode in reverse so that decoding runs forwards.
        for start in reversed(range(0, len(ids), num_lanes)):
            lane_freqs = frequencies[start : start + num_lanes]
            states = all_states[: len(lane_freqs)]
            (renorm_lanes,) = (states >> (63 - self._precision) >= lane_freqs).nonzero()
            renorm_states = states[renorm_lanes]
            stream.append(renorm_states.astype(_WORD_DTYPE))
            states[renorm_lanes] = renorm_states >> 32
            words_written += len(renorm_lanes)
            quotient, remainder = np.divmod(states, lane_freqs)
            np.add(
                (quotient << self._precision) + remainder,
                cum_freqs[start : start + num_lanes],
                states,
            )
            if start % segment_size == 0:
                crc = zlib.crc32(ids[start : start + segment_size].astype(_WORD_DTYPE))
                checkpoints[start // segment_size] = all_states, words_written, crc

        checkpoints["place"] = words_written - checkpoints["place"]
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self._table_crc, len(ids), num_lanes, segment_size
        )
        body = b"".join([header, checkpoints.tobytes(), *reversed(stream)])
        return body + _crc_trailer(body)

    def _decode_segment(
        self, checkpoint: np.void, stream: np.ndarray, num_tokens: int
    ) -> np.ndarray:
        ids = np.empty(num_tokens, _WORD_DTYPE)
        states = checkpoint["states"]
        offset = int(checkpoint["place"])
        for start in range(0, num_tokens, len(states)):
            states = states[: num_tokens - start]
            slots = states & (1 << self._precision) - 1
            ids[start : start + len(states)] = decoded_ids = self._id_of_slot.take(
                slots
            )
            states = self._frequencies.take(decoded_ids) * (states >> self._precision)
            states += slots - self._firsts.take(decoded_ids)
            (renorm_lanes,) = (states < _MIN_STATE).nonzero()
            states[renorm_lanes] = (
                states[renorm_lanes] << 32 | stream[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        if zlib.crc32(ids) != checkpoint["crc"]:
            raise CorruptBlockError("a segment's tokens do not match their checksum")
        return ids

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return a block's token ids in ``[start, stop)``, decoding only the segments needed."""
        body = memoryview(block)[:-_TRAILER_BYTES]
        trailer = block[-_TRAILER_BYTES:]
        if len(body) < _HEADER_BYTES or _crc_trailer(body) != trailer:
            raise CorruptBlockError("a block does not match its checksum")
        magic, table_crc, num_tokens, num_lanes, segment_size = struct.unpack_from(
            _HEADER_FORMAT, body
        )
        if (magic, table_crc) != (_MAGIC, self._table_crc):
            raise CorruptBlockError("a block was not coded with this frequency table")
        num_segments = -(-num_tokens // segment_size)
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(num_lanes), num_segments, _HEADER_BYTES
        )
        stream = np.frombuffer(
            body, _WORD_DTYPE, offset=_HEADER_BYTES + checkpoints.nbytes
        )

        aligned_start, stop = start - start % segment_size, (
            num_tokens if stop is None else min(stop, num_tokens)
        )
        segments = [
            self._decode_segment(
                checkpoints[pos // segment_size],
                stream,
                min(segment_size, num_tokens - pos),
            )
            for pos in range(aligned_start, stop, segment_size)
        ]
        return np.concatenate([np.empty(0, _WORD_DTYPE), *segments])[
            start - aligned_start : stop - aligned_start
        ]
