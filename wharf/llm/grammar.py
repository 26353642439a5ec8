"""Re-Pair grammar compression of token id sequences.

Frequent pairs of neighbouring ids are replaced by new symbols, again and again.
A rule names the two symbols it stands for, and its expansion length tells how
many ids those become, so a reader can find any id without expanding the rest.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np

ROUNDS = 6
LEAST_USES = 16
BUCKET_BITS = 20
#: Symbols fit 16 bits when the vocabulary leaves room below this number.
SHORT = 1 << 16


@dataclass
class Grammar:
    """``rules[i]`` is the pair that symbol ``base + i`` stands for; ``lengths[i]`` counts the ids it expands to."""

    base: int
    rules: np.ndarray
    lengths: np.ndarray

    @functools.cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all symbols in a row, and where each symbol's begin."""
        made: list[np.ndarray] = []
        one = np.arange(self.base, dtype=np.uint32)
        for left, right in self.rules.tolist():
            made.append(np.concatenate([made[s - self.base] if s >= self.base else one[s:s + 1] for s in (left, right)]))
        return np.concatenate([one, *made]), np.cumsum(self.sizes) - self.sizes

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that a sequence of symbols stands for."""
        ids, first = self.table
        count = self.sizes[symbols]
        ends = np.cumsum(count)
        at = np.repeat(first[symbols] - (ends - count), count)
        at += np.arange(len(at))
        return ids[at]

    @functools.cached_property
    def sizes(self) -> np.ndarray:
        """Ids per symbol, for all symbols."""
        return np.concatenate([np.ones(self.base, np.int64), self.lengths.astype(np.int64)])


def frequent_pairs(pairs: np.ndarray, open_: np.ndarray, most: int, turn: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``most`` frequent pairs, the positions where one stands and its number there.

    Pairs are counted in hash buckets, and a bucket speaks for one of its pairs;
    another that shares it gets its turn in a later round, as each ``turn`` deals
    the pairs to other buckets. ``open_`` tells where a pair may stand.
    """
    bits = 8 * pairs.itemsize
    factor = (0x9E3779B97F4A7C15 >> (64 - bits) | 1) * (2 * turn + 1) % (1 << bits)
    bucket = (pairs * pairs.dtype.type(factor)) >> pairs.dtype.type(bits - BUCKET_BITS)
    counts = np.bincount(bucket.view(np.int64) if bits == 64 else bucket, minlength=1 << BUCKET_BITS)
    least = max(LEAST_USES, int(np.partition(counts, -most)[-most]))
    at = np.flatnonzero((counts >= least)[bucket] & open_)
    pair, bucket = pairs[at], bucket[at]
    stands = np.zeros(1 << BUCKET_BITS, pairs.dtype)
    stands[bucket] = pair
    same = stands[bucket] == pair
    at, bucket = at[same], bucket[same]
    uses = np.bincount(bucket.astype(np.int64), minlength=1 << BUCKET_BITS)
    chosen = np.flatnonzero(uses >= LEAST_USES)
    chosen = np.sort(chosen[np.argsort(-uses[chosen], kind="stable")[:most]])
    number = np.full(1 << BUCKET_BITS, -1, np.int32)
    number[chosen] = np.arange(len(chosen))
    number = number[bucket]
    return stands[chosen], at[number >= 0], number[number >= 0]


def compress(ids: np.ndarray, last: np.ndarray, base: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, Grammar]:
    """Symbols and grammar for ``ids``, all below ``base``.

    ``last`` marks the final id of each document; no symbol reaches across it.
    Returned with it are the marks for the symbols.
    """
    room = max(SHORT - base, 0) or SHORT
    whole = np.uint32 if base + room <= SHORT else np.uint64  # holds a pair of symbols
    half = whole(4 * whole().itemsize)
    symbols, last = ids.astype(whole), last.copy()
    rules: list[np.ndarray] = []
    size = np.ones(base, np.int64)
    for turn in range(rounds):
        if len(symbols) < 2:
            break
        pairs = symbols[:-1] << half | symbols[1:]
        codes, at, rule = frequent_pairs(pairs, ~last[:-1], room // rounds, turn)
        if not len(codes):
            continue
        # of overlapping pairs every other one is taken, from the left
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        place = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
        at, rule = at[place % 2 == 0], rule[place % 2 == 0]
        symbols[at] = rule.astype(whole) + whole(len(size))
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        both = np.stack([codes >> half, codes & ((whole(1) << half) - whole(1))], axis=1).astype(np.uint32)
        rules.append(both)
        size = np.concatenate([size, size[both].sum(axis=1)])
    made = np.concatenate(rules) if rules else np.empty((0, 2), np.uint32)
    return symbols.astype(np.uint32), last, Grammar(base, made, size[base:].astype(np.uint32))
