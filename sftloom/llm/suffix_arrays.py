"""Suffix arrays of byte strings by induced sorting, as array operations.

Suffixes are smaller (S) or larger (L) than the one after them. The leftmost S suffix of each run decides the
rest: once those are in order, one pass over the byte values upwards puts all L suffixes in order, and one
downwards all S suffixes. A first such pass sorts the substrings between leftmost S positions; their ranks form
a shorter string, whose suffixes are sorted by ranks of ever longer stretches until all differ or the wanted
depth is reached. Suffixes that agree on that depth come in any order.
"""

from __future__ import annotations

import numpy as np

MULTIPLIER = np.uint64(0x2545F4914F6CDD1D)
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 65536, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, for at least ``n`` places."""
    have = next(iter(_powers), 0)
    if have < n:
        _powers.clear()
        size = 1 << max(16, (n - 1).bit_length())
        tables = []
        for base in (MULTIPLIER, INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers[size] = (tables[0], tables[1])
    return next(iter(_powers.values()))


class RollingHash:
    """Hashes of any stretches of one string, each in constant time."""

    def __init__(self, text: np.ndarray):
        power, self._inverse = _power_tables(len(text) + 1)
        self._sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[text] * power[:len(text)], dtype=np.uint64))

    def of(self, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return (self._sums[start + length] - self._sums[start]) * self._inverse[start]

    def all_of(self, length: int) -> np.ndarray:
        """The hash of the stretch of ``length`` from every place that has one."""
        n = max(0, len(self._sums) - length)
        return (self._sums[length:] - self._sums[:n]) * self._inverse[:n]


def _grouped(suffixes: np.ndarray, text: np.ndarray, into: list[list[np.ndarray]]) -> None:
    """Appends suffixes to the list of their first sign, keeping their order."""
    if not len(suffixes):
        return
    signs = text[suffixes]
    order = np.argsort(signs, kind="stable")
    signs, suffixes = signs[order], suffixes[order]
    cuts = np.flatnonzero(signs[1:] != signs[:-1]) + 1
    for sign, part in zip(signs[np.append(0, cuts)].tolist(), np.split(suffixes, cuts)):
        into[sign].append(part)


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, signs: int) -> np.ndarray:
    """All suffixes in order, from the leftmost S suffixes in order."""
    seeds: list[list[np.ndarray]] = [[] for _ in range(signs)]
    _grouped(leftmost, text, seeds)
    larger_lists: list[list[np.ndarray]] = [[] for _ in range(signs)]
    for sign in range(signs):
        done = 0
        while done < len(larger_lists[sign]):  # a run of one sign induces within its own list
            wave = np.concatenate(larger_lists[sign][done:])
            done = len(larger_lists[sign])
            before = wave[wave > 0] - 1
            _grouped(before[~smaller[before]], text, larger_lists)
        if seeds[sign]:
            before = np.concatenate(seeds[sign])
            before = before[before > 0] - 1
            _grouped(before[~smaller[before]], text, larger_lists)
    smaller_lists: list[list[np.ndarray]] = [[] for _ in range(signs)]  # each from the last to the first
    for sign in range(signs - 1, -1, -1):
        done = 0
        while done < len(smaller_lists[sign]):
            wave = np.concatenate(smaller_lists[sign][done:])
            done = len(smaller_lists[sign])
            before = wave[wave > 0] - 1
            _grouped(before[smaller[before]], text, smaller_lists)
        if larger_lists[sign]:
            before = np.concatenate(larger_lists[sign])[::-1]
            before = before[before > 0] - 1
            _grouped(before[smaller[before]], text, smaller_lists)
    out = [np.array([len(text) - 1])]  # nothing induces the end
    for large, small in zip(larger_lists, smaller_lists):
        out += large + ([np.concatenate(small)[::-1]] if small else [])
    return np.concatenate(out)


def _rank_stretches(names: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the suffixes of a string of names by their first ``depth`` names at least."""
    ranks, reach = names.copy(), 1
    tied = np.flatnonzero(np.bincount(ranks, minlength=len(ranks) + 1)[ranks] > 1)
    while reach < depth and len(tied):  # a rank is the number of smaller suffixes or, among equals, of those up to them
        after = np.append(ranks + 1, np.zeros(reach, np.int64))[tied + reach]
        key = ranks[tied] * (len(names) + 1) + after
        order = np.argsort(key)
        key, tied = key[order], tied[order]
        new = np.append(True, key[1:] != key[:-1])
        group = np.append(True, ranks[tied[1:]] != ranks[tied[:-1]])
        begin = np.maximum.accumulate(np.where(group, np.arange(len(tied)), 0))
        ranks[tied] = ranks[tied] + np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0)) - begin
        alone = new & np.append(new[1:], True)
        tied, reach = tied[~alone], reach * 2
    return ranks


def suffix_array(text: np.ndarray, depth: int, hashes: RollingHash) -> np.ndarray:
    """Start of every suffix in order of the first ``depth`` signs. The last sign must be 0 and stand only there."""
    n, signs = len(text), int(text.max()) + 1
    differs = np.append(text[1:] != text[:-1], True)
    nearest = np.where(differs, np.arange(n), n)
    nearest = np.minimum.accumulate(nearest[::-1])[::-1]  # where the run of equal signs ends
    smaller = np.append(text[:-1] < text[1:], True)[nearest]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = _induce(text, smaller, leftmost, signs)
    order = order[is_leftmost[order]]
    ends = np.append(leftmost[1:] + 1, n)
    number = np.empty(n, np.int64)
    number[leftmost] = np.arange(len(leftmost))
    at = number[order]
    length = ends[at] - order
    content = hashes.of(order, length)
    new = np.append(True, (content[1:] != content[:-1]) | (length[1:] != length[:-1]))
    names = np.empty(len(leftmost), np.int64)
    names[at] = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    names = _rank_stretches(names, depth // 2 + 2)
    return _induce(text, smaller, leftmost[np.argsort(names, kind="stable")], signs)


def repeated_places(order: np.ndarray, hashes: RollingHash, length: int) -> np.ndarray:
    """Whether the ``length`` signs from each place stand elsewhere too.

    The common prefixes of neighbours in order are looked up in text order, where half of all reads are in sequence.
    """
    stretch = hashes.all_of(length)
    out = np.zeros(len(order), bool)
    before = np.empty(len(order), np.int64)  # the suffix before each place's own in order
    before[order[1:]], before[order[0]] = order[:-1], len(order)
    place = np.flatnonzero(before[:len(stretch)] < len(stretch))
    place = place[stretch[place] == stretch[before[place]]]
    out[place] = out[before[place]] = True
    return out
