"""Suffix arrays by induced sorting, and common prefixes of neighbouring suffixes."""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one counts as smaller."""
    step = np.sign(np.diff(text))
    at = np.where(step != 0, np.arange(len(step)), len(step))
    at = np.minimum.accumulate(at[::-1])[::-1]  # the next place where neighbours differ
    return np.append(np.append(step, 1)[at] > 0, True)


def _induce(text: list[int], small: list[bool], starts: np.ndarray, seeds: list[int]) -> list[int]:
    """Sort all suffixes, given the leftmost-smaller ones (``seeds``) in order."""
    order = [-1] * len(text)
    ends = starts[1:].tolist()
    for i in reversed(seeds):
        c = text[i]
        ends[c] -= 1
        order[ends[c]] = i
    heads = starts[:-1].tolist()
    for i in order:  # grows while it is read: larger suffixes from the ones after them
        if i > 0 and not small[i - 1]:
            c = text[i - 1]
            order[heads[c]] = i - 1
            heads[c] += 1
    ends = starts[1:].tolist()
    for at in range(len(order) - 1, -1, -1):
        i = order[at]
        if i > 0 and small[i - 1]:
            c = text[i - 1]
            ends[c] -= 1
            order[ends[c]] = i - 1
    return order


def _names(text: np.ndarray, lefts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Rank of each leftmost-smaller substring, in sorted ``order``; equal substrings share one."""
    nexts = np.append(lefts[1:], len(text) - 1)
    size = (nexts - lefts + 1)[order]
    begin = lefts[order]
    same = size[1:] == size[:-1]
    live, step = np.flatnonzero(same), 0
    while len(live):
        equal = text[begin[live] + step] == text[begin[live + 1] + step]
        same[live[~equal]] = False
        step += 1
        live = live[equal & (size[live] > step)]
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(np.append(True, ~same)) - 1
    return names


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order; the last character must be the only 0.

    Suffixes smaller than their successor but not their predecessor are sorted
    first: by their substrings up to the next such place, and recursively where
    those are equal. They then induce the order of all others in linear time.
    """
    if len(text) < 2:
        return np.arange(len(text))
    small = _smaller_than_next(text)
    starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
    lefts = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    letters, smaller = text.tolist(), small.tolist()
    rough = np.array(_induce(letters, smaller, starts, lefts.tolist()))
    number = np.full(len(text), -1)
    number[lefts] = np.arange(len(lefts))
    order = number[rough]
    order = order[order >= 0]
    names = _names(text, lefts, order)
    if names.max() + 1 < len(names):
        order = suffix_array(names)
    return np.array(_induce(letters, smaller, starts, lefts[order].tolist()))


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix shares with its predecessor in ``order``, by text position.

    In text order the length drops by at most one per step, and by exactly one where
    the characters before both suffixes agree; only the other places are compared.
    """
    before = np.empty(len(text), np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    place = np.arange(len(text))
    fresh = np.ones(len(text), bool)
    fresh[1:] = (before[1:] <= 0) | (text[:-1] != text[np.maximum(before[1:] - 1, 0)])
    length = np.zeros(len(text), np.int64)
    live = np.flatnonzero(fresh & (before >= 0))
    step = 0
    while len(live):
        live = live[text[live + step] == text[before[live] + step]]  # the single 0 at the end stops every pair
        step += 1
        length[live] = step
    origin = np.maximum.accumulate(np.where(fresh, place, 0))
    return np.maximum(length[origin] - (place - origin), 0)
