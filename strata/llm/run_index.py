"""Strings repeated within a block of short texts, from its run-length compressed Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def suffix_order(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of all texts joined, each text closed by an end mark of its own.

    Returns (order, symbols).  Suffixes are ordered by 4, 8, 16, ... symbols,
    and only those not yet told apart are sorted again.  Numbers that hold 4
    symbols have room for 50,000 texts.
    """
    marks = len(texts)
    symbols = np.concatenate([np.append(np.frombuffer(t, np.uint8).astype(np.int64) + marks, i) for i, t in enumerate(texts)])
    size = len(symbols)
    # Past the last end mark the symbols start over, which orders nothing: the mark is unlike all others.
    packed = symbols
    for ahead in range(1, 4):
        packed = packed * (marks + 256) + np.roll(symbols, -ahead)
    order = np.argsort(packed)
    rank = np.empty(size, np.int64)

    def ranked(at: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Give the suffixes at these places of `order` the place where their group starts; keep those in groups."""
        starts = np.maximum.accumulate(np.where(first, at, 0))
        rank[order[at]] = starts
        last = np.append(first[1:], True)
        return at[~(first & last)]

    ordered = packed[order]
    unsure = ranked(np.arange(size), np.append(True, ordered[1:] != ordered[:-1]))
    span = 4
    while len(unsure):
        suffixes = order[unsure]
        packed = rank[suffixes] * size + rank[np.minimum(suffixes + span, size - 1)]
        again = np.argsort(packed)
        order[unsure], packed = suffixes[again], packed[again]
        unsure = ranked(unsure, np.append(True, packed[1:] != packed[:-1]))
        span *= 2
    return order, symbols


def common_lengths(buffer: bytes, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Bytes that `buffer` has in common from each place in `a` and in `b`, up to `most`."""
    padded = buffer + bytes(8)
    words = np.ndarray(len(buffer) + 1, "<u8", padded, strides=(1,))
    length, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(open_):
        at = length[open_]
        differ = words[a[open_] + at] ^ words[b[open_] + at]
        low = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) // 8)
        length[open_] = np.minimum(at + same, most[open_])
        open_ = open_[(same == 8) & (length[open_] < most[open_])]
    return length


def repeated_bytes(texts: list[bytes], least: int) -> list[np.ndarray]:
    """For each text, which bytes lie in a string of `least` bytes that starts anywhere else in the block.

    The transform lists the symbol before each suffix in sorted order.  Only at
    the ends of its runs of equal symbols are suffixes sampled, with the bytes
    they have in common with their neighbour across the run's end.  Inside a
    run, a suffix matches its neighbour as far as the suffix before it in the
    text does, less one byte; so one pass over the text carries the samples on
    to the longest match of every position.
    """
    order, symbols = suffix_order(texts)
    before = symbols[order - 1]
    ends = np.flatnonzero(before[1:] != before[:-1])
    a, b = order[ends], order[ends + 1]
    sizes = np.array([len(t) + 1 for t in texts])
    stops = np.repeat(np.cumsum(sizes) - 1, sizes)
    common = common_lengths(b"\0".join(texts) + b"\0", a, b, np.minimum(stops[a] - a, stops[b] - b))
    reach = np.zeros(len(symbols), np.int64)
    for places in (a, b):
        np.maximum.at(reach, places, places + common)
    matched = np.maximum.accumulate(reach) - np.arange(len(symbols))
    starts = np.flatnonzero(matched >= least)
    edges = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + least, -1)
    covered = np.cumsum(edges[:-1]) > 0
    return [part[:-1] for part in np.split(covered, np.cumsum(sizes)[:-1])]
