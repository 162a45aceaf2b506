"""Deep-shallow sorting of suffixes: multikey sorting near the start, blind tries for what stays equal."""

from __future__ import annotations

import numpy as np

#: Bytes compared eight at a time before the blind tries take over.
SHALLOW = 32


class _Fork:
    """A branching of a blind trie: strings below it agree up to ``at`` and differ there."""

    __slots__ = ("at", "down", "some")

    def __init__(self, at: int, some: int):
        self.at, self.some, self.down = at, some, {}


def blind_order(rows: np.ndarray) -> list[int]:
    """Order of byte strings of equal length, by a trie that keeps only the places where they branch.

    A string walks down by its bytes at the branching places alone; one full
    comparison with any string it meets there then tells where it leaves the path.
    """
    strings = [r.tobytes() for r in rows]
    equal: dict[bytes, list[int]] = {}
    for n, s in enumerate(strings):
        equal.setdefault(s, []).append(n)
    root: _Fork | int | None = None
    for s, (first, *_) in equal.items():
        node = root
        while isinstance(node, _Fork):
            node = node.down.get(s[node.at], node.some)
        if node is None:
            root = first
            continue
        other = strings[node]
        at = int.from_bytes(a := s, "big") ^ int.from_bytes(other, "big")
        at = len(a) - (at.bit_length() + 7) // 8
        above, node = None, root
        while isinstance(node, _Fork) and node.at < at:
            above, node = node, node.down[s[node.at]]
        if isinstance(node, _Fork) and node.at == at:
            node.down[s[at]] = first
            continue
        fork = _Fork(at, first)
        fork.down = {s[at]: first, other[at]: node}
        if above is None:
            root = fork
        else:
            above.down[s[above.at]] = fork
    out, stack = [], [root] if root is not None else []
    while stack:
        node = stack.pop()
        if isinstance(node, _Fork):
            stack += [node.down[b] for b in sorted(node.down, reverse=True)]
        else:
            out += equal[strings[node]]
    return out


def suffix_order(group: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Order of the rows of ``suffixes`` (bytes, width a multiple of 8) within each ``group``."""
    words = np.ascontiguousarray(suffixes).view(">u8").astype(np.uint64)
    order = np.argsort(group, kind="stable")
    cell = np.cumsum(np.concatenate([[0], np.diff(group[order]) != 0]).astype(np.int64)) if len(order) else order
    for word in range(min(SHALLOW // 8, words.shape[1])):
        open_ = np.flatnonzero(np.bincount(cell)[cell] > 1)
        if not len(open_):
            return order
        key = words[order[open_], word]
        inner = np.lexsort((key, cell[open_]))
        order[open_] = order[open_[inner]]
        new = np.zeros(len(order), bool)
        new[open_[1:]] = key[inner][1:] != key[inner][:-1]
        new[1:] |= cell[1:] != cell[:-1]
        new[0] = False
        cell = np.cumsum(new)
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]])) if len(cell) else []
    for start, end in zip(starts[:-1], starts[1:]):
        if end - start > 1:
            some = order[start:end]
            order[start:end] = some[blind_order(suffixes[some, SHALLOW:])]
    return order
