"""An adaptive context-mixing range coder for one block of token ids.

A block is split into *lanes* of consecutive ids. Each lane has its own range coder. All lanes advance in lockstep and
update one shared model, so the work is vectorized. No state is shared between blocks.

Block layout (little-endian)::

    4 bytes   "TKB1"
    uint32    number of ids
    uint32    CRC-32 of the ids as uint32
    uint32    size of the alphabet in bytes
    ...       alphabet: zlib-compressed bitmap of the ids present
    uint16[]  number of code words per lane
    uint32[]  code words, concatenated in lane order
    uint32    CRC-32 of everything above
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

ID_BITS = 20

_MAGIC = b"TKB1"
_HEADER = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_CHECKSUM_BYTES = 4
_LANE_IDS = 1024
_WORD_BITS = 32
_FULL_RANGE = 2**64 - 1

_WEIGHT_BITS = 10
_PAIR_CONTEXT_BITS = 18
_RECORD_BITS = 3
_REFRESH_STEPS = 32
# Odd multipliers that hash a pair of ids into the order-2 context slots.
_PAIR_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77)


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _ContextMixingModel:
    """Predicts the next symbol of every lane from contexts of order 0, 1 and 2.

    Order 0 uses the symbol frequencies seen so far. Orders 1 and 2 each store a predicted symbol and a recent hit
    history per context. The three are mixed linearly. The two histories, and whether the predictions agree, select a
    set of weights, which adapts to how often each order was correct when that set was selected.
    """

    def __init__(self, symbol_count: int, lane_count: int):
        self._frequency_bits = min(max(symbol_count.bit_length() + 3, 16), ID_BITS + 1)
        self.total_bits = self._frequency_bits + _WEIGHT_BITS
        self._counts = np.ones(symbol_count, np.int64)
        self._credit = np.tile([[4], [1], [1]], 2 << 2 * _RECORD_BITS)
        # Each entry packs, from high to low bits: lane rank (to resolve write conflicts), hit history, prediction.
        self._entries = np.zeros(symbol_count + (1 << _PAIR_CONTEXT_BITS), np.uint32)
        self._ranks = np.arange(lane_count, dtype=np.uint32) << ID_BITS + _RECORD_BITS
        self._contexts = np.repeat([[0], [symbol_count]], lane_count, axis=1)
        self._previous = np.zeros(lane_count, np.uint32)
        self._step, self._lessons = 0, []
        self._refresh()
        self._predict()

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size for each lane's symbol, out of 2 ** ``total_bits``."""
        mass_below = self._stakes * (self._guesses < symbols)
        mass_at = self._stakes * (self._guesses == symbols)
        start, size = _gather(self._order_0, symbols) * self._base
        return start + mass_below[0] + mass_below[1], size + mass_at[0] + mass_at[1]

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``targets``.

        Subtracting the probability mass of the two predictions reduces this to an order-0 lookup.
        """
        second_is_lower = self._guesses[1] < self._guesses[0]
        starts = self._base * _gather(self._order_0[0], self._guesses)
        starts[0] += self._stakes[1] * second_is_lower
        starts[1] += self._stakes[0] * ~second_is_lower
        mass_below = np.minimum(np.maximum(targets, starts) - starts, self._stakes)
        return _gather(
            self._symbol_at, (targets - mass_below[0] - mass_below[1]) // self._base
        )

    def learn(self, symbols: np.ndarray) -> None:
        """Update the model with the symbols just coded and predict the next ones."""
        hits = self._guesses == symbols
        histories = (self._records << 1 | hits) & (1 << _RECORD_BITS) - 1
        predictions = symbols ^ (self._guesses ^ symbols) * np.minimum(histories, 1)
        # Keep the largest entry when lanes share a context, since plain assignment has no guaranteed write order.
        self._entries[self._contexts.ravel()] = 0
        np.maximum.at(
            self._entries,
            self._contexts.ravel(),
            (self._ranks | histories << ID_BITS | predictions).ravel(),
        )

        pair_hash = (
            self._previous * _PAIR_MULTIPLIERS[0] ^ symbols
        ) * _PAIR_MULTIPLIERS[1]
        self._contexts[0], self._contexts[1] = symbols, len(self._counts) + (
            pair_hash >> 32 - _PAIR_CONTEXT_BITS
        )
        self._previous = symbols

        self._lessons.append((symbols, self._selection, *hits))
        self._step += 1
        if self._step % _REFRESH_STEPS == 0 or self._step.bit_count() == 1:
            seen_symbols, selections, order_1_hits, order_2_hits = map(
                np.concatenate, zip(*self._lessons)
            )
            highest_hit_order = np.maximum(
                order_1_hits, 2 * order_2_hits.astype(np.uint32)
            )
            outcomes = highest_hit_order * self._credit.shape[1] + selections
            self._counts += np.bincount(seen_symbols, minlength=len(self._counts))
            self._credit += np.bincount(outcomes, minlength=self._credit.size).reshape(
                self._credit.shape
            )
            self._lessons = []
            self._refresh()
        self._predict()

    def _predict(self) -> None:
        entries = _gather(self._entries, self._contexts)
        self._guesses, self._records = (
            entries & (1 << ID_BITS) - 1,
            entries >> ID_BITS & (1 << _RECORD_BITS) - 1,
        )
        predictions_agree = self._guesses[0] == self._guesses[1]
        self._selection = (
            self._records[0] << _RECORD_BITS | self._records[1]
        ) << 1 | predictions_agree
        weights = _gather(self._weights, self._selection)
        self._base, self._stakes = weights[0], weights[1:]

    def _refresh(self) -> None:
        frequencies = _quantize_counts(self._counts, self._frequency_bits)
        self._order_0 = np.array(
            [np.cumsum(frequencies) - frequencies, frequencies], np.uint32
        )
        self._symbol_at = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), frequencies
        )
        self._weights = _quantize_counts(self._credit, _WEIGHT_BITS).astype(np.uint32)
        self._weights[1:] <<= self._frequency_bits


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids, each below 2 ** ``ID_BITS``."""
    if not len(ids) or ids.min() < 0 or int(ids.max()) >> ID_BITS:
        raise ValueError(
            f"a block holds at least one id, and ids have at most {ID_BITS} bits"
        )
    id_bitmap = np.zeros(int(ids.max()) + 1, bool)
    id_bitmap[ids] = True
    symbols = np.zeros(_block_shape(len(ids)), np.uint32)
    symbols.ravel()[: len(ids)] = (np.cumsum(id_bitmap, dtype=np.uint32) - 1)[ids]
    words, word_counts = _encode_lanes(symbols, int(id_bitmap.sum()))
    alphabet = zlib.compress(np.packbits(id_bitmap))
    header = struct.pack(
        _HEADER, _MAGIC, len(ids), zlib.crc32(ids.astype("<u4")), len(alphabet)
    )
    body = b"".join([header, alphabet, word_counts.astype("<u2"), words.astype("<u4")])
    return body + _checksum(body)


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block to little-endian uint32 token ids. Raises :class:`CorruptBlockError` on a checksum mismatch."""
    body = block[:-_CHECKSUM_BYTES]
    if not body.startswith(_MAGIC) or not block.endswith(_checksum(body)):
        raise CorruptBlockError(
            "the bytes of a token block do not match their checksum"
        )
    _, id_count, checksum, alphabet_bytes = struct.unpack_from(_HEADER, body)
    lane_count, step_count = _block_shape(id_count)
    counts_offset = _HEADER_BYTES + alphabet_bytes
    id_bitmap = np.unpackbits(
        np.frombuffer(zlib.decompress(body[_HEADER_BYTES:counts_offset]), np.uint8)
    )
    alphabet = np.flatnonzero(id_bitmap).astype("<u4")
    word_counts = np.frombuffer(body, "<u2", lane_count, counts_offset).astype(np.int64)
    words = np.frombuffer(body, "<u4", offset=counts_offset + 2 * lane_count).astype(
        np.uint64
    )
    ids = alphabet[
        _decode_lanes(words, word_counts, step_count, len(alphabet)).ravel()[:id_count]
    ]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError(
            "the decoded ids of a token block do not match their checksum"
        )
    return ids


def _encode_lanes(
    symbols: np.ndarray, symbol_count: int
) -> tuple[np.ndarray, np.ndarray]:
    lane_count, step_count = symbols.shape
    model = _ContextMixingModel(symbol_count, lane_count)
    capacity = step_count + 2
    words = np.zeros(lane_count * capacity, np.uint32)
    starts = np.arange(lane_count) * capacity
    low = np.zeros(lane_count, np.uint64)
    width = np.full(lane_count, _FULL_RANGE, np.uint64)
    write_pos = starts.copy()
    for step_symbols in np.ascontiguousarray(symbols.T):
        start, size = model.interval(step_symbols)
        unit = width >> model.total_bits
        increment = unit * start
        low += increment
        width = unit * size
        carry_pos = write_pos[low < increment] - 1
        while len(carry_pos):
            words[carry_pos] += 1
            carry_pos = carry_pos[words[carry_pos] == 0] - 1
        renorm_lanes = np.flatnonzero(width < 1 << _WORD_BITS)
        words[write_pos[renorm_lanes]] = low[renorm_lanes] >> _WORD_BITS
        write_pos[renorm_lanes] += 1
        low[renorm_lanes] <<= _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(step_symbols)
    words[write_pos], words[write_pos + 1] = low >> _WORD_BITS, low.astype(np.uint32)
    word_counts = write_pos + 2 - starts
    return words[(np.arange(capacity) < word_counts[:, None]).ravel()], word_counts


def _decode_lanes(
    words: np.ndarray, word_counts: np.ndarray, step_count: int, symbol_count: int
) -> np.ndarray:
    lane_count = len(word_counts)
    model = _ContextMixingModel(symbol_count, lane_count)
    read_pos = np.cumsum(word_counts) - word_counts + 2
    code = words[read_pos - 2] << _WORD_BITS | words[read_pos - 1]
    width = np.full(lane_count, _FULL_RANGE, np.uint64)
    symbols = np.empty((step_count, lane_count), np.uint32)
    for step in range(step_count):
        unit = width >> model.total_bits
        symbols[step] = step_symbols = model.find((code // unit).astype(np.uint32))
        start, size = model.interval(step_symbols)
        code -= unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < 1 << _WORD_BITS)
        code[renorm_lanes] = (
            code[renorm_lanes] << _WORD_BITS | words[read_pos[renorm_lanes]]
        )
        read_pos[renorm_lanes] += 1
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(step_symbols)
    return symbols.T


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little")


def _block_shape(id_count: int) -> tuple[int, int]:
    """Return the number of lanes in a block and the number of steps per lane."""
    lane_count = -(-id_count // _LANE_IDS)
    return lane_count, -(-id_count // lane_count)


def _gather(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[..., indices]``, skipping the bounds check for speed. The indices must be in range."""
    return table.take(indices, axis=-1, mode="clip")


def _quantize_counts(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale ``counts`` to positive integers that sum to at most 2 ** ``bits`` along the first axis."""
    return 1 + counts * ((1 << bits) - len(counts)) // counts.sum(axis=0)
