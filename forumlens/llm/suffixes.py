"""Suffix order of a byte text by two-stage sorting, and the common prefixes of neighbours.

Only suffixes smaller than their successors are sorted directly. Every other suffix is one byte
followed by a suffix whose place is already known, so scanning the buckets of first bytes in
order puts the rest in place.
"""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like the bytes."""
    padded = np.concatenate((text, np.zeros(8, np.uint8))).astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i : i + len(text)]
    return out


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether the suffix at each place is smaller than the next one; the last one is not."""
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    # Within a run of equal bytes the byte after the run decides.
    change = np.where(step != 0, np.arange(len(text)), len(text))
    change = np.minimum.accumulate(change[::-1])[::-1]
    return step[change] > 0


def _sort_directly(places: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Places in order of their first ``depth`` bytes; only ties are compared further."""
    group = np.zeros(len(places), np.int64)
    tied = np.arange(len(places))
    for shift in range(0, depth, 8):
        at = places[tied] + shift
        key = np.where(at < len(words), words[np.minimum(at, len(words) - 1)], 0)
        order = np.lexsort((key, group[tied]))
        places[tied], key = places[tied][order], key[order]
        new = np.ones(len(tied), bool)
        new[1:] = (np.diff(group[tied]) != 0) | (key[1:] != key[:-1])
        starts = np.flatnonzero(new)
        group[tied] = tied[starts][np.cumsum(new) - 1]
        sizes = np.diff(np.append(starts, len(tied)))
        tied = tied[np.repeat(sizes > 1, sizes)]
        if not len(tied):
            break
    return places


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """All places of ``text`` in order of their suffixes, compared on ``depth`` bytes at least."""
    if not len(text):
        return np.zeros(0, np.int64)
    smaller = _smaller_than_next(text)
    direct = _sort_directly(np.flatnonzero(smaller), _words(text), depth)
    ends = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    done = []

    def put_before(placed: np.ndarray, byte: int) -> np.ndarray:
        """Hand on the places before ``placed``; returns those that belong into this bucket."""
        before = placed[placed > 0] - 1
        before = before[~smaller[before]]
        first = text[before]
        later = before[first > byte]
        later = later[np.argsort(text[later], kind="stable")]
        cuts = np.flatnonzero(np.diff(text[later])) + 1
        for part in np.split(later, cuts) if len(later) else ():
            waiting[text[part[0]]].append(part)
        return before[first == byte]

    for byte in range(256):
        front = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(front):
            done.append(front)
            front = put_before(front, byte)
        sorted_here = direct[ends[byte] : ends[byte + 1]]
        if len(sorted_here):
            done.append(sorted_here)
            put_before(sorted_here, byte)
    return np.concatenate(done)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of each place in ``order`` and the one before, up to ``most``."""
    found = np.zeros(len(order), np.int64)
    words = np.concatenate((_words(text), np.zeros(most + 8, np.uint64)))
    open_ = np.arange(1, len(order))
    for shift in range(0, most, 8):
        differ = words[order[open_] + shift] ^ words[order[open_ - 1] + shift]
        ended = differ != 0
        # The equal bytes before the first one that differs.
        found[open_[ended]] = shift + sum((differ[ended] >> np.uint64(8 * i) == 0).astype(np.int64) for i in range(1, 8))
        open_ = open_[~ended]
        if not len(open_):
            break
    found[open_] = most
    # Zeros stand in for what is past the end.
    found[1:] = np.minimum(found[1:], np.minimum(len(text) - np.maximum(order[1:], order[:-1]), most))
    return found
