"""Suffix arrays by induced sorting, and permuted common prefixes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate


def _induce(text: Sequence[int], small: bytearray, sizes: list[int], seeds: list[int]) -> list[int]:
    """Sort all suffixes, given some sorted leftmost-smaller ones.

    The seeds go to the ends of their buckets; a pass from the left places the
    larger-type suffixes before them, and a pass from the right the smaller ones.
    """
    order = [-1] * len(text)
    ends = list(accumulate(sizes))
    tails = ends[:]
    for i in reversed(seeds):
        tails[text[i]] -= 1
        order[tails[text[i]]] = i
    heads = [0, *ends[:-1]]
    for i in order:  # the loop also meets what it places further on
        if i > 0 and not small[i - 1]:
            c = text[i - 1]
            order[heads[c]] = i - 1
            heads[c] += 1
    tails = ends[:]
    for at in range(len(order) - 1, -1, -1):
        i = order[at]
        if i > 0 and small[i - 1]:
            c = text[i - 1]
            tails[c] -= 1
            order[tails[c]] = i - 1
    return order


def suffix_array(text: Sequence[int], symbols: int) -> list[int]:
    """Start places of all suffixes of ``text`` in order.

    The text holds numbers below ``symbols`` and ends with its only 0. Time is
    linear: the substrings between leftmost-smaller places are sorted and named,
    and if names repeat, the text of names, half as long at most, is sorted first.
    """
    n = len(text)
    if n == 1:
        return [0]
    small = bytearray(n)  # 1: this suffix is smaller than the next
    small[n - 1] = 1
    for i in range(n - 2, -1, -1):
        small[i] = text[i] < text[i + 1] or (text[i] == text[i + 1] and small[i + 1])
    marks = [i for i in range(1, n) if small[i] and not small[i - 1]]
    sizes = [0] * symbols
    for c in text:
        sizes[c] += 1
    ends = dict(zip(marks, [*marks[1:], n - 1]))
    names, name, last = {}, -1, None
    for i in _induce(text, small, sizes, marks):
        if i in ends:
            piece = text[i : ends[i] + 1]
            if piece != last:
                name, last = name + 1, piece
            names[i] = name
    if name + 1 < len(marks):
        marks = [marks[i] for i in suffix_array([names[i] for i in marks], name + 1)]
    else:
        marks.sort(key=names.__getitem__)
    return _induce(text, small, sizes, marks)


def common_prefixes(text: Sequence[int], order: list[int]) -> tuple[list[int], list[int]]:
    """For each suffix, in the order of the text: the suffix before it in sorted
    order (-1: none), and how many symbols the two have in common."""
    before = [-1] * len(text)
    for left, right in zip(order, order[1:]):
        before[right] = left
    shared, run = [0] * len(text), 0
    for i, j in enumerate(before):
        if j < 0:
            run = 0
            continue
        while text[i + run] == text[j + run]:  # the last symbol is unique, which ends any run
            run += 1
        shared[i] = run
        run = max(run - 1, 0)
    return before, shared


def repeated_starts(texts: list[Sequence[int]], length: int) -> list[list[int]]:
    """For each text the places where a string of ``length`` symbols starts that
    also starts elsewhere in one of the texts."""
    joined: list[int] = []
    begins = []
    for text in texts:
        begins.append(len(joined))
        joined += [c + 2 for c in text]
        joined.append(1)  # parts texts; no match of enough symbols crosses it
    joined.append(0)
    before, shared = common_prefixes(joined, suffix_array(joined, max(joined) + 1))
    hit = bytearray(len(joined))
    for i, run in enumerate(shared):
        if run >= length:
            hit[i] = hit[before[i]] = 1
    return [[i for i in range(len(t) - length + 1) if hit[b + i]] for b, t in zip(begins, texts)]
