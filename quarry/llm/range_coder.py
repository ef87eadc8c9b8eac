"""An adaptive range coder for token ids that works on many blocks side by side.

Every block starts from a reset model and can be checked and decoded on its own. For each id the
model guesses what followed the last two ids (order 2) and the last one (order 1) before, and holds
the overall frequencies (order 0). How often such guesses come true is learned in three contexts,
whose estimates are mixed with weights that follow their success. The mixture drives the coder: a
flag says which guess is right, and only otherwise the id itself is coded by its frequency.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1024
FLAG_BITS, ID_BITS = 12, 20
SLOTS = 512  # remembered contexts per order and block
RENEWAL = 128  # ids between two updates of the mixture
WORD_BITS = np.uint64(FLAG_BITS + ID_BITS)  # also the size of the words that blocks are written in
WORD = np.uint64(1 << 32)
LITERAL, FIRST_ORDER, SECOND_ORDER = range(3)


class _Memory:
    """What came after a context in each block, as ``id << 2 | trust`` with a trust from 0 to 3."""

    def __init__(self, blocks: int):
        #: A context's slots of all blocks lie side by side, so those of frequent ids stay in the cache.
        self.block = np.arange(blocks)
        self.held = np.zeros(blocks * SLOTS, dtype=np.int32)

    def look(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.at = (context & (SLOTS - 1)) * len(self.block) + self.block[: len(context)]
        self.found = self.held.take(self.at)
        self.trust = self.found & 3
        return self.found >> 2, self.trust

    def learn(self, ids: np.ndarray, right: np.ndarray) -> None:
        kept = self.found + np.where(right, self.trust < 3, np.int32(-1))
        self.held[self.at] = np.where(right | (self.trust > 0), kept, ids << 2)


class _Model:
    """Guesses and flag frequencies of every block."""

    def __init__(self, blocks: int):
        self.last, self.before = np.zeros(blocks, np.int32), np.zeros(blocks, np.int32)
        self.second, self.first = _Memory(blocks), _Memory(blocks)
        #: How often each flag came: per block, trust of the second and of the first order.
        self.counts = np.zeros((blocks, 4, 4, 3))
        #: Where in ``counts`` the flags of the last steps belong.
        self.fresh: list[np.ndarray] = []
        self.scores = np.zeros((blocks, 3))
        self.rows = np.arange(blocks, dtype=np.int32) * 16
        self._mix()

    def _mix(self) -> None:
        """Renew the estimates of the three contexts, their weights and the flag frequencies."""
        prior = np.array([2.7, 0.15, 0.15])
        seen = (self.counts.sum(axis=2, keepdims=True), self.counts.sum(axis=1, keepdims=True))
        sums = (*seen, seen[0].sum(axis=1, keepdims=True))
        chances = [(s + prior) / (s + prior).sum(axis=3, keepdims=True) for s in sums]
        odds = np.exp(self.scores - self.scores.max(axis=1, keepdims=True))
        weights = odds / odds.sum(axis=1, keepdims=True)
        mixed = sum(weights[:, i, None, None, None] * c for i, c in enumerate(chances))
        self.logs = [np.log(c) for c in chances]
        scaled = (mixed * ((1 << FLAG_BITS) - 3)).astype(np.int64) + 1
        #: Per block and context: frequency of the first order's flag, and of the second's.
        self.flag_1, self.flag_2 = scaled[..., FIRST_ORDER].ravel(), scaled[..., SECOND_ORDER].ravel()

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the flags of the two guesses start in ``1 << FLAG_BITS``, for the first ``n`` blocks."""
        last = self.last[:n]
        self.guess_2, trust_2 = self.second.look(last * 421 + self.before[:n] * 97)
        self.guess_1, trust_1 = self.first.look(last)
        self.context = self.rows[:n] + (trust_2 << 2 | trust_1)
        from_2 = (1 << FLAG_BITS) - self.flag_2.take(self.context)
        return from_2 - self.flag_1.take(self.context), from_2

    def learn(self, ids: np.ndarray, second: np.ndarray, first: np.ndarray) -> None:
        """Take in the next ids, and which of them the second and the first order guessed."""
        n = len(ids)
        self.fresh.append(self.context * 3 + (second * np.int8(SECOND_ORDER) + first))
        self.second.learn(ids, second)
        self.first.learn(ids, self.guess_1 == ids)
        self.before[:n] = self.last[:n]
        self.last[:n] = ids
        if len(self.fresh) == RENEWAL:
            came = np.bincount(np.concatenate(self.fresh), minlength=self.counts.size).reshape(self.counts.shape)
            gained = [(came * log).sum(axis=(1, 2, 3)) for log in self.logs]
            self.scores = 0.9 * self.scores + np.stack(gained, axis=1)
            self.counts += came
            self.fresh = []
            self._mix()


def _frequencies(ids: np.ndarray) -> np.ndarray:
    """Frequencies that add up to ``1 << ID_BITS``, at least 1 for every id that occurs."""
    counts = np.bincount(ids)
    spare = (1 << ID_BITS) - np.count_nonzero(counts)
    table = counts * spare // len(ids) + (counts > 0)
    table[counts.argmax()] += (1 << ID_BITS) - table.sum()
    return table


def _settle(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks whose interval is narrower than a word, and their leading word, which is shifted out.

    An interval that reaches into the next leading word is cut to its larger part first.
    """
    due = np.flatnonzero(span < WORD)
    start, width = low[due], span[due]
    split = np.flatnonzero((start ^ (start + width)) >= WORD)
    if len(split):
        lower = WORD - (start[split] & (WORD - np.uint64(1)))
        upper = width[split] - lower
        start[split] += np.where(upper > lower, lower, np.uint64(0))
        width[split] = np.maximum(upper, lower)
    low[due] = start << WORD_BITS
    span[due] = width << WORD_BITS
    return due, start >> WORD_BITS


def _narrow(low: np.ndarray, span: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
    """Go on with the part ``[start, start + size)`` of ``1 << 32`` of every interval."""
    unit = span >> WORD_BITS
    low += unit * start.view(np.uint64)
    np.multiply(unit, size.view(np.uint64), out=span)


def _part(
    second: np.ndarray, first: np.ndarray, from_1: np.ndarray, from_2: np.ndarray, below: np.ndarray, own: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Start and size, out of ``1 << 32``, of what the flags and an id's frequency stand for."""
    start = np.where(second, from_2 << ID_BITS, np.where(first, from_1 << ID_BITS, below * from_1))
    size = np.where(second, (1 << FLAG_BITS) - from_2 << ID_BITS, np.where(first, from_2 - from_1 << ID_BITS, own * from_1))
    return start, size


def encode_ids(ids: np.ndarray) -> tuple[bytes, list[bytes], list[int]]:
    """Code ids below 65,536 in blocks of ``BLOCK_IDS``: the frequency table, the blocks, their CRC-32."""
    if not len(ids):
        return b"", [], []
    table = _frequencies(ids)
    below = np.cumsum(table) - table
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.zeros(blocks * BLOCK_IDS, np.int32)
    padded[: len(ids)] = ids
    steps = padded.reshape(blocks, BLOCK_IDS).T.copy()
    rest = len(ids) - (blocks - 1) * BLOCK_IDS
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    out, used = np.zeros((blocks, BLOCK_IDS + 2), np.uint32), np.zeros(blocks, np.int64)
    model = _Model(blocks)
    for step in range(BLOCK_IDS if blocks > 1 else rest):
        n = blocks if step < rest else blocks - 1
        now, its_low, its_span = steps[step, :n], low[:n], span[:n]
        from_1, from_2 = model.predict(n)
        second = now == model.guess_2
        first = ~second & (now == model.guess_1)
        _narrow(its_low, its_span, *_part(second, first, from_1, from_2, below.take(now), table.take(now)))
        model.learn(now, second, first)
        due, words = _settle(its_low, its_span)
        out[due, used[due]] = words
        used[due] += 1
    for words in (low >> WORD_BITS, low & (WORD - np.uint64(1))):
        out[np.arange(blocks), used] = words
        used += 1
    sums = [zlib.crc32(ids[i : i + BLOCK_IDS].astype("<u2").tobytes()) for i in range(0, len(ids), BLOCK_IDS)]
    payloads = [row[:size].astype("<u4").tobytes() for row, size in zip(out, used)]
    return zlib.compress(table.astype("<u4").tobytes(), 1), payloads, sums


def decode_ids(table: bytes, payloads: list[bytes], sums: list[int], count: int) -> np.ndarray:
    """The ``count`` ids again; raises ValueError when a block does not match its checksum."""
    if not count:
        return np.zeros(0, np.int32)
    frequencies = np.frombuffer(zlib.decompress(table), "<u4").astype(np.int64)
    below = np.cumsum(frequencies) - frequencies
    id_at = np.repeat(np.arange(len(frequencies), dtype=np.uint16), frequencies)
    blocks = len(payloads)
    sizes = np.array([len(p) // 4 for p in payloads])
    data = np.concatenate([np.frombuffer(b"".join(payloads), "<u4"), np.zeros(2, "<u4")])
    at = np.cumsum(sizes) - sizes
    code = data[at].astype(np.uint64) << WORD_BITS | data[at + 1]
    at += 2
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    steps = np.zeros((BLOCK_IDS, blocks), np.int32)
    rest = count - (blocks - 1) * BLOCK_IDS
    model = _Model(blocks)
    for step in range(BLOCK_IDS if blocks > 1 else rest):
        n = blocks if step < rest else blocks - 1
        its_low, its_span, its_code = low[:n], span[:n], code[:n]
        from_1, from_2 = model.predict(n)
        value = ((its_code - its_low) // (its_span >> WORD_BITS)).view(np.int64)
        flag = value >> ID_BITS
        second = flag >= from_2
        first = ~second & (flag >= from_1)
        found = id_at.take((value / from_1).astype(np.int64), mode="clip").astype(np.int32)
        now = np.where(second, model.guess_2, np.where(first, model.guess_1, found))
        _narrow(its_low, its_span, *_part(second, first, from_1, from_2, below.take(found), frequencies.take(found)))
        steps[step, :n] = now
        model.learn(now, second, first)
        due, _ = _settle(its_low, its_span)
        code[due] = code[due] << WORD_BITS | data.take(at[due], mode="clip")
        at[due] += 1
    ids = steps.T.reshape(-1)[:count]
    for block, checksum in enumerate(sums):
        if zlib.crc32(ids[block * BLOCK_IDS : (block + 1) * BLOCK_IDS].astype("<u2").tobytes()) != checksum:
            raise ValueError(f"block {block} does not match its checksum")
    return ids
