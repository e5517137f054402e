"""A static range asymmetric numeral system (rANS) coder (Duda, 2013) with interleaved states (Giesen, 2014).

Id ``i`` of a block belongs to lane ``i % lanes``. The lanes each have a 64-bit state, advance in lockstep and
share one stream of 32-bit words. Block layout (little-endian)::

    header       "rANS", id count (u64), lanes (u32), steps between checkpoints (u32)
    checkpoints  for each: word offset (u64), CRC-32 of its ids as u32 (u32), the states of all lanes (u64)
    words        u32

Decoding can start at any checkpoint, and needs only the block and the shared frequency table.
"""

import struct
import zlib

import numpy as np

PRECISION = 20
MAX_LANES = 2048
CHECKPOINT_STEPS = 512

_HEADER, _MAGIC = "<4sQII", b"rANS"
_HEADER_BYTES = struct.calcsize(_HEADER)
_WORD_BITS = np.uint64(32)
_SLOT_BITS = np.uint64(PRECISION)
_LOWEST_STATE = np.uint64(1 << 31)
_SLOT_MASK = np.uint64((1 << PRECISION) - 1)
_HEADROOM_BITS = np.uint64(63 - PRECISION)


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def normalise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to frequencies that sum to ``2 ** PRECISION``, giving every nonzero count at least 1."""
    is_nonzero = counts > 0
    remaining_slots = (1 << PRECISION) - int(is_nonzero.sum())
    if remaining_slots < 0:
        raise ValueError(f"more than {1 << PRECISION} different ids")
    frequencies = is_nonzero + np.floor(
        counts / max(counts.sum(), 1) * remaining_slots
    ).astype(np.int64)
    frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
    return frequencies


def _checkpoint_type(lanes: int) -> np.dtype:
    return np.dtype([("word", "<u8"), ("checksum", "<u4"), ("states", "<u8", (lanes,))])


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class Coder:
    """Encodes and decodes blocks using a frequency table from `normalise_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._first_slots = np.cumsum(self._frequencies) - self._frequencies
        self._id_of_slot = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        ).repeat(frequencies)

    def encode(
        self, ids: np.ndarray, steps: int = CHECKPOINT_STEPS, max_lanes: int = MAX_LANES
    ) -> bytes:
        """Encode ``ids`` as one block. They are encoded in reverse so that they decode in their original order."""
        lanes = min(max(-(-len(ids) // steps), 1), max_lanes)
        checkpoints = np.zeros(-(-len(ids) // (lanes * steps)), _checkpoint_type(lanes))
        frequencies = self._frequencies.take(ids)
        first_slots = self._first_slots.take(ids)
        if not frequencies.all():
            raise ValueError("an id has no frequency in the table")
        states = np.full(lanes, _LOWEST_STATE)
        emitted = []
        word_count = 0
        for start in reversed(range(0, len(ids), lanes)):
            frequency = frequencies[start : start + lanes]
            state = states[: len(frequency)]
            overflow_lanes = np.flatnonzero(state >= frequency << _HEADROOM_BITS)
            emitted.append(state[overflow_lanes].astype("<u4"))
            word_count += len(overflow_lanes)
            state[overflow_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << _SLOT_BITS)
                + remainder
                + first_slots[start : start + lanes]
            )
            if start % (lanes * steps) == 0:
                checkpoints[start // (lanes * steps)] = (
                    word_count,
                    _checksum(ids[start : start + lanes * steps]),
                    states,
                )
        checkpoints["word"] = word_count - checkpoints["word"]
        header = struct.pack(_HEADER, _MAGIC, len(ids), lanes, steps)
        return b"".join([header, checkpoints.tobytes(), *reversed(emitted)])

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Decode and verify the ids in ``[start, end)`` of a block, using the surrounding checkpoints."""
        try:
            magic, count, lanes, steps = struct.unpack_from(_HEADER, block)
            if magic != _MAGIC or not lanes or not steps:
                raise ValueError("no block header")
            interval = lanes * steps
            checkpoints = np.frombuffer(
                block, _checkpoint_type(lanes), -(-count // interval), _HEADER_BYTES
            )
            words = np.frombuffer(
                block, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes
            )
        except (struct.error, ValueError, OverflowError) as error:
            raise CorruptBlockError(f"the block cannot be read: {error}") from error
        end = count if end is None else end
        if end > count:
            raise CorruptBlockError(f"the block has {count} ids, not {end}")
        indices = range(start // interval, -(-end // interval))
        parts = [
            self._from_checkpoint(
                checkpoints[n : n + 2], words, min(interval, count - n * interval)
            )
            for n in indices
        ]
        return np.concatenate([np.empty(0, "<u4"), *parts])[start % interval :][
            : end - start
        ]

    def _from_checkpoint(
        self, checkpoints: np.ndarray, words: np.ndarray, count: int
    ) -> np.ndarray:
        """Decode ``count`` ids starting at the first checkpoint.

        The final states must match the next checkpoint, or the encoder's initial state if there is none.
        """
        checkpoint, *following = checkpoints
        states = checkpoint["states"].copy()
        position = int(checkpoint["word"])
        ids = np.empty(count, "<u4")
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slots = state & _SLOT_MASK
            ids[start : start + len(state)] = decoded = self._id_of_slot.take(
                slots.view(np.int64)
            ).astype(np.intp)
            state[:] = (
                self._frequencies.take(decoded) * (state >> _SLOT_BITS)
                + slots
                - self._first_slots.take(decoded)
            )
            underflow_lanes = np.flatnonzero(state < _LOWEST_STATE)
            refill = words[position : position + len(underflow_lanes)]
            position = position + len(underflow_lanes)
            if len(refill) < len(underflow_lanes):
                raise CorruptBlockError("the block ends too early")
            state[underflow_lanes] = state[underflow_lanes] << _WORD_BITS | refill
        if _checksum(ids) != checkpoint["checksum"]:
            raise CorruptBlockError("the ids do not match their checksum")
        if (states != (following[0]["states"] if following else _LOWEST_STATE)).any():
            raise CorruptBlockError("the states do not reach the next checkpoint")
        return ids
