"""Suffix arrays in NumPy: induced sorting and permuted common prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of `text` in order. `text` holds small numbers and ends with its only smallest one.

    Suffixes are classified as smaller (S) or larger (L) than the next one. The leftmost S
    suffixes of each run are sorted first: their substrings by induction, equal ones by what
    follows them. All others are induced from these, one bucket (first number) at a time with
    one vector operation for all its suffixes.
    """
    small = _is_small(text)
    seeds = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    if len(seeds) > 1:
        order = _induced(text, seeds[np.argsort(text[seeds], kind="stable")])
        seed = np.zeros(len(text), bool)
        seed[seeds] = True
        ranked = order[seed[order]]
        names = np.empty(len(text), np.int32)
        names[ranked] = np.cumsum(np.r_[True, ~_same_substrings(text, seeds, ranked)]) - 1
        seeds = seeds[_order_of_names(names[seeds])]
    return _induced(text, seeds)


def _is_small(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last suffix counts as small."""
    step = np.sign(text[1:].astype(np.int32) - text[:-1])
    at = np.where(step != 0, np.arange(len(step), dtype=np.int32), len(step))
    following = np.minimum.accumulate(at[::-1])[::-1]
    return np.r_[np.r_[step, 1][following] > 0, True]


def _dealt(text: np.ndarray, starts: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append starts to the buckets of their first numbers, in order."""
    if len(starts):
        first = text[starts]
        order = np.argsort(first, kind="stable")
        starts, first = starts[order], first[order]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for number, part in zip(first[np.r_[0, cuts]].tolist(), np.split(starts, cuts)):
            buckets[number].append(part)


def _induced(text: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in the order that follows from the order of the leftmost S suffixes."""
    size = int(text.max()) + 1
    none = np.zeros(0, np.int32)
    given: list[list[np.ndarray]] = [[] for _ in range(size)]
    _dealt(text, seeds, given)
    coming: list[list[np.ndarray]] = [[] for _ in range(size)]
    larger = [none] * size
    for number in range(size):  # L suffixes, from the smallest bucket on
        own = new = np.concatenate([none, *coming[number]])
        parts = [own]
        while len(new):
            before = new[new > 0] - 1
            new = before[text[before] == number]
            parts.append(new)
        larger[number] = np.concatenate(parts)
        before = np.concatenate([larger[number], *given[number]])
        before = before[before > 0] - 1
        _dealt(text, before[text[before] > number], coming)
    coming = [[] for _ in range(size)]
    out = [none] * size
    for number in range(size - 1, -1, -1):  # S suffixes, from the largest bucket down, last ones first
        own = new = np.concatenate([none, *coming[number]])
        parts = [own]
        while len(new):
            before = new[new > 0] - 1
            new = before[text[before] == number]
            parts.append(new)
        smaller = np.concatenate(parts)
        if number == text[-1]:
            smaller = np.array([len(text) - 1], np.int32)
        out[number] = np.concatenate([larger[number], smaller[::-1]])
        before = np.concatenate([smaller, larger[number][::-1]])
        before = before[before > 0] - 1
        _dealt(text, before[text[before] < number], coming)
    return np.concatenate(out)


def _same_substrings(text: np.ndarray, seeds: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Whether neighbours in `ranked` start equal substrings, up to and with the next seed's first number."""
    length = np.zeros(len(text), np.int32)
    length[seeds] = np.diff(np.r_[seeds, len(text) - 1]) + 1
    a, b = ranked[:-1], ranked[1:]
    same = length[a] == length[b]
    left, k = np.flatnonzero(same), 0
    while len(left):
        differs = text[a[left] + k] != text[b[left] + k]
        same[left[differs]] = False
        k += 1
        left = left[~differs & (length[a[left]] > k)]
    return same


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """Order of all suffixes of a string of names, by doubling the length that ranks tell apart."""
    reach, count = 1, len(names)
    sizes = np.bincount(names)
    rank = (np.cumsum(sizes) - sizes).astype(np.int32)[names]  # the number of suffixes before it
    while True:
        ahead = np.zeros(count, np.int32)
        ahead[:-reach] = rank[reach:] + 1
        tied = np.bincount(rank, minlength=count)[rank] > 1
        if not tied.any() or reach >= count:
            return np.argsort(rank, kind="stable")
        some = np.flatnonzero(tied)
        pairs = rank[some].astype(np.int64) * (count + 1) + ahead[some]
        order = np.argsort(pairs)
        fresh = np.r_[True, pairs[order][1:] != pairs[order][:-1]]
        own = rank[some][order]
        head = np.r_[True, own[1:] != own[:-1]]
        place = np.arange(len(some), dtype=np.int32)
        begin = np.maximum.accumulate(np.where(head, place, 0))
        group = np.maximum.accumulate(np.where(fresh, place, 0))
        rank[some[order]] = own + group - begin
        reach *= 2


def common_prefixes(content: np.ndarray, order: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix, by its start, with the suffix before it in `order`.

    `left` tells how many bytes of `content` a suffix may use. A start whose preceding byte equals
    that of its neighbour has one byte less in common than the start before; only the others are
    compared, eight bytes at a time.
    """
    before = np.empty(len(order), np.int32)
    before[order[1:]], before[order[0]] = order[:-1], -1
    at = np.arange(len(order), dtype=np.int32)
    padded = np.r_[content, np.zeros(8, np.uint8)]
    words = np.ndarray((len(content) + 1,), "<u8", padded.data, strides=(1,))
    carried = np.zeros(len(order), bool)
    some = before[1:] > 0
    carried[1:][some] = content[at[1:][some] - 1] == content[before[1:][some] - 1]
    carried[1:] &= (left[1:] == left[:-1] - 1) & (before[:-1] >= 0)
    carried[1:][some] &= left[before[1:][some]] == left[before[1:][some] - 1] - 1
    heads = np.flatnonzero(~carried)
    common = np.zeros(len(order), np.int32)
    active = heads[before[heads] >= 0]
    most = np.minimum(left, left[before])
    while len(active):
        a, b = active + common[active], before[active] + common[active]
        differ = words[a] ^ words[b]
        equal = np.bitwise_count((differ & (np.uint64(0) - differ)) - np.uint64(1)).astype(np.int32) >> 3
        common[active] = np.minimum(common[active] + equal, most[active])
        active = active[(differ == 0) & (common[active] < most[active])]
    head = np.maximum.accumulate(np.where(carried, 0, at))
    return np.maximum(common[head] - (at - head), 0)
