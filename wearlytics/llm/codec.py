"""Lossless compression of token ids: context mixing with a range coder.

A block of ids is cut into equal stretches, the lanes, which are coded side by
side, one id of each per step. All lanes share one model of the block, so that
what one of them has seen helps the others. The model mixes three predictions of
the next id: how often each id has occurred (order 0), and the id expected after
the last one (order 1) and after the last two (order 2). How far the expected
ids are trusted follows from how often such expectations have come true.

The model starts afresh in every block and every block has a checksum, so each
can be read on its own and damage stays within one.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TIDS"
HEADER = struct.Struct("<4s4I")  # magic, ids, lanes, alphabet, words; then comes the checksum of all else

# An order-0 distribution adds up to 1 << ORDER0_BITS. The mixture has SHARES
# shares of that size, of which at least one follows the order-0 distribution.
ORDER0_BITS, SHARES = 21, 64
MIX_BITS = ORDER0_BITS + SHARES.bit_length() - 1
SURE = 7  # highest confidence in an expected id
MAX_ID = (1 << ORDER0_BITS - 1) - 1
MAX_LANES, LANE_IDS = 4096, 512  # ids side by side, and ids of each lane in a block with fewer lanes
REFRESH = 64  # steps after which the distributions are worked out anew; sooner at the start
LOW32 = np.uint64(0xFFFFFFFF)
S32 = np.uint64(32)


class CorruptBlock(ValueError):
    """A block whose bytes are not what was written."""


class Model:
    """What the coder knows of a block so far. Encoder and decoder keep equal copies."""

    def __init__(self, alphabet: int, lanes: int, n: int):
        self.alphabet = alphabet
        self.counts = np.zeros(alphabet, np.int64)
        # Expected ids with the confidence in the lowest three bits.
        self.after_one = np.zeros(alphabet, np.int32)
        self.after_two = np.zeros(1 << max(8, min(20, n.bit_length())), np.int32)
        self.last = np.zeros(lanes, np.intp)
        self.place = np.zeros(lanes, np.intp)
        # By the two confidences: expectations that failed, came true for order 1, for order 2.
        self.outcomes = np.tile(np.array([8, 1, 1], np.int64), ((SURE + 1) ** 2, 1))
        self.seen: list[np.ndarray] = []
        self.judged: list[np.ndarray] = []
        self.steps = 0
        self.refresh()

    def refresh(self) -> None:
        """Work out the order-0 distribution and the weights from all that has been coded."""
        if self.seen:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=self.alphabet)
            cells = np.bincount(np.concatenate(self.judged), minlength=self.outcomes.size)
            self.outcomes += cells.reshape(self.outcomes.shape)
            self.seen, self.judged = [], []
        whole = 1 << ORDER0_BITS
        each = 1 + self.counts * (whole - self.alphabet) // max(1, int(self.counts.sum()))
        each[-1] += whole - each.sum()
        # The mixture adds up to 1 << MIX_BITS, so all its parts fit in 32 bits.
        self.width = each.astype(np.int32)
        self.below = (np.cumsum(each) - each).astype(np.int32)
        self.owner = None  # which id each point of the distribution belongs to; only a decoder asks
        shares = self.outcomes[:, 1:] * (SHARES - 2) // self.outcomes.sum(axis=1, keepdims=True)
        self.weight1, self.weight2 = np.ascontiguousarray(shares.T.astype(np.int32)) << ORDER0_BITS
        self.weight0 = (SHARES - shares.sum(axis=1)).astype(np.int32)

    def expect(self) -> None:
        """Look up the expected ids of every lane and their weights."""
        entry1, entry2 = _at(self.after_one, self.last), _at(self.after_two, self.place)
        self.id1, self.id2 = entry1 >> 3, entry2 >> 3
        self.sure1, self.sure2 = entry1 & SURE, entry2 & SURE
        self.sure = ((self.sure2 << 3) | self.sure1).astype(np.intp)
        self.w0, self.w1, self.w2 = (_at(w, self.sure) for w in (self.weight0, self.weight1, self.weight2))

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids' intervals in the mixture."""
        self.ids, places = ids, ids.astype(np.intp)
        self.hit1, self.hit2 = self.id1 == ids, self.id2 == ids
        start = self.w0 * _at(self.below, places) + self.w1 * (self.id1 < ids) + self.w2 * (self.id2 < ids)
        return start, self.w0 * _at(self.width, places) + self.w1 * self.hit1 + self.w2 * self.hit2

    def find(self, at: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the given points."""
        if self.owner is None:
            self.owner = np.repeat(np.arange(self.alphabet, dtype=np.int32), self.width)
        # An expected id's own weight lies at the start of its interval. Without
        # those two stretches, the points are those of the order-0 distribution.
        start1 = self.w0 * _at(self.below, self.id1.astype(np.intp)) + self.w2 * (self.id2 < self.id1)
        start2 = self.w0 * _at(self.below, self.id2.astype(np.intp)) + self.w1 * (self.id1 <= self.id2)
        within1 = np.minimum(np.maximum(at - start1, 0), self.w1)
        within2 = np.minimum(np.maximum(at - start2, 0), self.w2)
        return _at(self.owner, ((at - within1 - within2) // self.w0).astype(np.intp))

    def learn(self) -> None:
        """Take in the ids, one of every lane, whose intervals were asked for last."""
        ids, fresh = self.ids.astype(np.intp), self.ids << 3
        self.after_one[self.last] = fresh + np.minimum(self.sure1 + 1, SURE) * self.hit1
        self.after_two[self.place] = fresh + np.minimum(self.sure2 + 1, SURE) * self.hit2
        self.seen.append(ids)
        self.judged.append(self.sure * 3 + np.maximum(self.hit1.view(np.int8), self.hit2.view(np.int8) << 1))
        pair = self.last * 0x9E3779B1 + ids * 0x85EBCA6B
        self.place = (pair >> 7) & (len(self.after_two) - 1)
        self.last = ids
        self.steps += 1
        if self.steps % REFRESH == 0 or self.steps < REFRESH and self.steps & (self.steps - 1) == 0:
            self.refresh()


def _at(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``table[places]`` for places within the table, in about half the time."""
    return table.take(places, mode="clip")


def _narrow(low: np.ndarray, span: np.ndarray, start: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Narrow every lane's range to an interval, in place; the lanes that must shift out a word."""
    step = span >> np.uint64(MIX_BITS)
    low += step * start.astype(np.uint64)
    np.multiply(step, width.astype(np.uint64), out=span)
    return np.flatnonzero(span <= LOW32)


def _shift(low: np.ndarray, span: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """Shift the upper word out of the given lanes and return it.

    A range that straddles two upper words is cut to the part in the lower one.
    """
    was = low[lanes]
    rest = was & LOW32
    span[lanes] = np.minimum(span[lanes], LOW32 - rest + np.uint64(1)) << S32
    low[lanes] = rest << S32
    return was >> S32


def encode(ids: np.ndarray) -> bytes:
    """One block holding ``ids``, which are from 0 to ``MAX_ID``."""
    n = len(ids)
    if not n:
        return _sealed(HEADER.pack(MAGIC, 0, 0, 0, 0), b"")
    alphabet = int(ids.max()) + 1
    if alphabet > MAX_ID + 1:
        raise ValueError(f"token ids above {MAX_ID} cannot be stored")
    lanes = min(MAX_LANES, -(-n // LANE_IDS))
    steps = -(-n // lanes)
    table = np.zeros(steps * lanes, np.int32)
    table[:n] = ids
    model = Model(alphabet, lanes, n)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    sent, senders = [], []
    for now in np.ascontiguousarray(table.reshape(lanes, steps).T):
        model.expect()
        full = _narrow(low, span, *model.interval(now))
        sent.append(_shift(low, span, full).astype(np.uint32))
        senders.append(full.astype(np.uint16))
        model.learn()
    every = np.arange(lanes, dtype=np.uint16)
    sent += [(low >> S32).astype(np.uint32), (low & LOW32).astype(np.uint32)]
    senders += [every, every]
    owner = np.concatenate(senders)
    words = np.concatenate(sent)[np.argsort(owner, kind="stable")]
    rest = np.bincount(owner, minlength=lanes).astype("<u4").tobytes() + words.astype("<u4").tobytes()
    return _sealed(HEADER.pack(MAGIC, n, lanes, alphabet, len(words)), rest)


def _sealed(header: bytes, rest: bytes) -> bytes:
    return header + zlib.crc32(rest, zlib.crc32(header)).to_bytes(4, "little") + rest


def decode(block: bytes) -> np.ndarray:
    """The ids of a block, as little-endian unsigned 32-bit integers."""
    header, rest = block[: HEADER.size], memoryview(block)[HEADER.size + 4 :]
    if len(block) < HEADER.size + 4 or header[:4] != MAGIC:
        raise CorruptBlock("this is not a block of token ids")
    if block[HEADER.size : HEADER.size + 4] != zlib.crc32(rest, zlib.crc32(header)).to_bytes(4, "little"):
        raise CorruptBlock("the block's checksum does not match its content")
    _, n, lanes, alphabet, n_words = HEADER.unpack(header)
    if not n:
        return np.zeros(0, "<u4")
    counts = np.frombuffer(rest, "<u4", lanes).astype(np.int64)
    words = np.frombuffer(rest, "<u4", n_words, 4 * lanes).astype(np.uint64)
    following = np.cumsum(counts) - counts  # each lane's next word
    offset = (words[following] << S32) | words[following + 1]
    following += 2
    model = Model(alphabet, lanes, n)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    steps = -(-n // lanes)
    table = np.empty((steps, lanes), "<u4")
    for step in range(steps):
        model.expect()
        share = span >> np.uint64(MIX_BITS)
        ids = model.find((offset // share).astype(np.int32))
        start, width = model.interval(ids)
        offset -= share * start.astype(np.uint64)
        full = _narrow(low, span, start, width)
        _shift(low, span, full)
        offset[full] = (offset[full] << S32) | words[following[full]]
        following[full] += 1
        table[step] = ids
        model.learn()
    return np.ascontiguousarray(table.T).reshape(-1)[:n]
