"""Suffix arrays of byte strings by induced sorting, and their permuted common prefixes, in numpy.

Suffixes are classified as larger or smaller than their successor.  The
leftmost smaller ones of each run are sorted first; all others follow from
them in two linear passes over the buckets of first bytes.  Each step handles
a whole bucket at once.

To sort the leftmost smaller ones, the pieces of text between them get names in
their order, and the suffixes of this much shorter sequence of names are sorted
the same way, until all names differ.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; equal bytes take the class of their successor."""
    n = len(text)
    differs = np.append(np.flatnonzero(text[:-1] != text[1:]), n - 1)
    grows = np.append(text[differs[:-1]] < text[differs[:-1] + 1], False)
    return np.repeat(grows, np.diff(differs, prepend=-1))


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Order of all suffixes that follows from the order of ``seeds``."""
    ends = np.cumsum(sizes)
    order = np.full(len(text), -1, np.int64)

    def spread(found: np.ndarray, edge: np.ndarray, step: int) -> None:
        """Put suffixes at the free edge of their buckets, in the order given."""
        by = np.argsort(text[found], kind="stable")
        first = text[found[by]]
        counts = np.bincount(first, minlength=len(sizes))
        place = np.arange(len(by)) - np.repeat(np.cumsum(counts) - counts, counts)
        order[edge[first] + step * place] = found[by]
        edge += step * counts

    tails = ends - 1
    spread(seeds[::-1], tails, -1)
    seeded = tails + 1
    heads = ends - sizes
    spread(np.array([len(text) - 1]), heads, 1)
    for value in np.flatnonzero(sizes):
        at = ends[value] - sizes[value]
        while at < heads[value]:
            now, at = order[at:heads[value]], heads[value]
            before = now[now > 0] - 1
            spread(before[~smaller[before]], heads, 1)
        now = order[seeded[value]:ends[value]]
        before = now[now > 0] - 1
        spread(before[~smaller[before]], heads, 1)
    tails = ends - 1
    for value in np.flatnonzero(sizes)[::-1]:
        at = ends[value]
        while at > tails[value] + 1:
            now, at = order[tails[value] + 1:at][::-1], tails[value] + 1
            before = now[now > 0] - 1
            spread(before[smaller[before]], tails, -1)
        now = order[ends[value] - sizes[value]:heads[value]][::-1]
        before = now[now > 0] - 1
        spread(before[smaller[before]], tails, -1)
    return order


def _induce_names(names: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The same for a sequence of names, one suffix at a time: most names are rare, so buckets are small."""
    ends = np.cumsum(sizes)
    placed = np.full(len(names), -1)
    by = seeds[np.argsort(names[seeds], kind="stable")]
    counts = np.bincount(names[seeds], minlength=len(sizes))
    placed[np.repeat(ends - np.cumsum(counts), counts) + np.arange(len(by))] = by
    heads = ends - sizes
    placed[heads[names[-1]]] = len(names) - 1
    heads[names[-1]] += 1
    # For each suffix the bucket of the one before it, or -1 where that is of the other class or missing.
    before = np.concatenate([[-1], names[:-1], [-1]])
    of_smaller = np.concatenate([[False], smaller[:-1], [False]])
    order, edge, bucket = placed.tolist(), heads.tolist(), np.where(of_smaller, -1, before).tolist()
    for i in order:  # grows ahead of this loop
        first = bucket[i]
        if first >= 0:
            at = edge[first]
            order[at] = i - 1
            edge[first] = at + 1
    edge, bucket = (ends - 1).tolist(), np.where(of_smaller, before, -1).tolist()
    for i in reversed(order):
        first = bucket[i]
        if first >= 0:
            at = edge[first]
            order[at] = i - 1
            edge[first] = at - 1
    return np.fromiter(order, np.int64, len(order))


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    out = np.empty(len(text) + 8, np.uint64)
    for k in range(8):
        part = np.frombuffer(padded.tobytes()[k:], np.uint64, (len(padded) - k) // 8)
        own = out[k::8]
        own[:] = part[:len(own)]
    return out


def common_prefixes(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Lengths of the common prefixes of the suffixes at ``a`` and ``b``, up to about ``most``."""
    length = np.zeros(len(a), np.int64)
    live = np.arange(len(a))
    end = len(words) - 1
    for done in range(0, most, 8):
        differ = words[np.minimum(a[live] + done, end)] ^ words[np.minimum(b[live] + done, end)]
        stop = differ != 0
        lowest = differ[stop] & (~differ[stop] + np.uint64(1))
        length[live[stop]] = done + np.frexp(lowest.astype(float))[1] - 1 >> 3 if not done else done + (
            (np.frexp(lowest.astype(float))[1] - 1) >> 3)
        live = live[~stop]
        if not len(live):
            break
    length[live] = most
    return length


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in suffix order; suffixes equal for ``depth`` places may come in any order.

    ``text`` holds bytes or, as 32-bit numbers from 0, names.
    """
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    sizes = np.bincount(text)
    induce = _induce if text.dtype == np.uint8 else _induce_names
    order = induce(text, smaller, leftmost, sizes)
    if len(leftmost) < 2:
        return order
    # Name the pieces between leftmost smaller suffixes: equal pieces share a name, larger pieces a larger one.
    is_left = np.zeros(len(text), bool)
    is_left[leftmost] = True
    pieces = order[is_left[order]]
    spans = np.zeros(len(text), np.int64)
    spans[leftmost] = np.diff(np.append(leftmost, len(text) - 1)) + 1
    same_size = spans[pieces[1:]] == spans[pieces[:-1]]
    alike = np.zeros(len(pieces), bool)
    pairs = np.flatnonzero(same_size)
    most = int(min(spans.max(), depth) + 8)
    width = text.itemsize
    shared = common_prefixes(_words(text.view(np.uint8)), width * pieces[pairs], width * pieces[pairs + 1], width * most)
    alike[pairs + 1] = shared >= width * np.minimum(spans[pieces[pairs]], most)
    names = np.empty(len(text), np.int32)
    names[pieces] = np.cumsum(~alike) - 1
    if not alike.any():
        return induce(text, smaller, pieces, sizes)
    return induce(text, smaller, leftmost[suffix_array(names[leftmost], depth)], sizes)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position its predecessor in suffix order and the length they share, up to ``most``.

    Only where the bytes before the two differ must the length be measured;
    elsewhere it is one less than that of the position before.
    """
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    here = np.arange(len(text))
    measured = (before <= 0) | (here == 0) | (text[here - 1] != text[before - 1])
    at = np.flatnonzero(measured & (before >= 0))
    lengths = np.zeros(len(text), np.int64)
    lengths[at] = common_prefixes(_words(text), at, before[at], most)
    last = np.maximum.accumulate(np.where(measured, here, 0))
    # A length cut at ``most`` says nothing about later positions: measure those that it would shorten.
    capped = np.flatnonzero((lengths[last] >= most) & (last != here) & (before >= 0))
    out = np.maximum(lengths[last] - (here - last), 0)
    out[capped] = common_prefixes(_words(text), capped, before[capped], most)
    return before, out
