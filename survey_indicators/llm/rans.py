"""Range asymmetric numeral system (rANS) with static frequencies, vectorised over lanes.

A block of ids is dealt to ``lanes`` coder states in turn: id ``i`` belongs to lane
``i % lanes``. All lanes write into one stream of 32-bit words and share one frequency table,
so NumPy codes one id of every lane at a time. The states at every ``CHECKPOINT_STEPS``-th
step are kept as checkpoints, at which decoding can begin.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

LANES = 2048
CHECKPOINT_STEPS = 256
MAGIC = b"RNS1"
_HEAD = struct.Struct("<4sIIQQ")
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


@dataclass(frozen=True)
class FrequencyTable:
    """Frequencies that sum to ``2 ** bits``; every id that occurs has one at least."""

    freq: np.ndarray
    start: np.ndarray
    symbol: np.ndarray
    bits: int


def frequency_table(counts: np.ndarray) -> FrequencyTable:
    """Scale corpus counts (one per id) to a power of two."""
    seen = counts > 0
    present = int(seen.sum())
    bits = max(18, present.bit_length() + 2)
    total = max(1, int(counts.sum()))
    room = (1 << bits) - present
    freq = np.where(seen, 1 + np.floor(counts / total * room * (1 - 1e-12)), 0).astype(np.int64)
    if present:
        freq[np.argmax(freq)] += (1 << bits) - freq.sum()
    start = np.cumsum(freq) - freq
    symbol = np.repeat(np.arange(len(freq), dtype=np.uint32), freq)
    return FrequencyTable(freq.astype(np.uint64), start.astype(np.uint64), symbol, bits)


def encode(ids: np.ndarray, table: FrequencyTable) -> bytes:
    lanes = int(np.clip(len(ids) // CHECKPOINT_STEPS, 1, LANES))
    bits, limit = np.uint64(table.bits), np.uint64(63 - table.bits)
    state = np.full(lanes, _LOW)
    words, emitted, states, positions = [], 0, [], []
    for step in reversed(range(-(-len(ids) // lanes))):
        part = ids[step * lanes:(step + 1) * lanes]
        freq, x = table.freq[part], state[:len(part)]
        full = x >= freq << limit
        out = x[full]
        words.append(out.astype(np.uint32))
        emitted += len(out)
        x = np.where(full, x >> _WORD, x)
        whole = x // freq
        state[:len(part)] = (whole << bits) + (x - whole * freq) + table.start[part]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
            positions.append(emitted)
    stream = np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)
    at = emitted - np.array(positions[::-1], dtype=np.uint64)
    body = b"".join([at.astype("<u8").tobytes(), *(s.astype("<u8").tobytes() for s in states[::-1]),
                     stream.astype("<u4").tobytes()])
    head = _HEAD.pack(MAGIC, lanes, len(states), len(ids), emitted)
    return head + body + struct.pack("<I", zlib.crc32(head + body))


def decode(data: bytes, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive), decoded from the nearest checkpoint before them."""
    if len(data) < _HEAD.size + 4 or zlib.crc32(data[:-4]) != struct.unpack("<I", data[-4:])[0]:
        raise ValueError("a token block is damaged: its checksum differs")
    magic, lanes, n_checkpoints, n_ids, n_words = _HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token block")
    last = n_ids if last is None else min(last, n_ids)
    if first >= last:
        return np.empty(0, np.uint32)
    at = np.frombuffer(data, "<u8", n_checkpoints, _HEAD.size)
    offset = _HEAD.size + 8 * n_checkpoints
    begin = first // (lanes * CHECKPOINT_STEPS)
    x = np.frombuffer(data, "<u8", lanes, offset + 8 * lanes * begin).copy()
    words = np.frombuffer(data, "<u4", n_words, offset + 8 * lanes * n_checkpoints)
    word, bits, mask = int(at[begin]), np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    steps, out = range(begin * CHECKPOINT_STEPS, -(-last // lanes)), []
    for step in steps:
        live = min(lanes, n_ids - step * lanes)
        slot = x[:live] & mask
        symbol = table.symbol[slot]
        y = table.freq[symbol] * (x[:live] >> bits) + slot - table.start[symbol]
        short = np.flatnonzero(y < _LOW)
        y[short] = (y[short] << _WORD) | words[word:word + len(short)]
        word += len(short)
        x[:live] = y
        out.append(symbol)
    skip = first - steps.start * lanes
    return np.concatenate(out)[skip:skip + last - first]
