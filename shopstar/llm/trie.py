"""A prefix tree of ordered sets that links each new set to the similar ones it already holds."""

from __future__ import annotations

import numpy as np


class _Node:
    __slots__ = ("part", "next", "ends", "least", "most", "group")

    def __init__(self, part: np.ndarray):
        self.part = part  # the elements between the parent and this node
        self.next: dict[int, _Node] = {}
        self.ends: list[tuple[int, int]] = []  # number and size of the sets that end here
        self.least, self.most = 1 << 62, 0  # sizes of the sets at and below this node
        self.group = -1  # one of the sets below while all of them are linked, -2 once they aren't


class LinkTrie:
    """Links sets whose Jaccard similarity is at least ``percent`` / 100, up to connectivity.

    Sets come as ascending ids in one global order, so that similar sets share their way down and
    their overlap with a probe is counted once for all of them. A subtree is left when none of its
    sets can reach the similarity any more, given the elements missed so far and the sizes below, or
    when all of them are linked to the probe already. ``size`` may exceed the ids given; the other
    elements must be in no other set.
    """

    def __init__(self, universe: int, percent: int):
        self.percent = percent
        self.marked = np.zeros(universe, bool)
        self.root = _Node(np.empty(0, np.int64))
        self.up: list[int] = []

    def find(self, i: int) -> int:
        """The smallest number linked to set ``i``."""
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def _similar(self, shared: int, size: int, other: int) -> bool:
        return 100 * shared >= self.percent * (size + other - shared)

    def add(self, ids: np.ndarray, size: int) -> None:
        """Link the set to similar ones, then insert it."""
        me = len(self.up)
        self.up.append(me)
        self.marked[ids] = True
        stack = [(self.root, 0, 0)]
        while stack:
            node, missed, shared = stack.pop()
            if node.group >= 0 and self.find(node.group) == self.find(me):
                continue
            hits = int(np.count_nonzero(self.marked[node.part]))
            missed, shared = missed + len(node.part) - hits, shared + hits
            # the similarity possible is highest for a set of size + missed elements
            best = min(max(size + missed, node.least), node.most)
            if not self._similar(min(size, best - missed), size, best):
                continue
            for other, other_size in node.ends:
                if self._similar(shared, size, other_size):
                    a, b = self.find(other), self.find(me)
                    self.up[max(a, b)] = min(a, b)
            # the stack takes the last first: children that the probe shares
            stack += [(c, missed, shared) for c in
                      sorted(node.next.values(), key=lambda c: bool(self.marked[c.part[0]]))]
        self.marked[ids] = False
        self._insert(ids, size, me)

    def _note(self, node: _Node, size: int, me: int) -> None:
        node.least, node.most = min(node.least, size), max(node.most, size)
        if node.group == -1:
            node.group = me
        elif node.group >= 0 and self.find(node.group) != self.find(me):
            node.group = -2

    def _insert(self, ids: np.ndarray, size: int, me: int) -> None:
        node, at = self.root, 0
        self._note(node, size, me)
        while at < len(ids):
            first = int(ids[at])
            child = node.next.get(first)
            if child is None:
                child = node.next[first] = _Node(ids[at:])
                at = len(ids)
            else:
                most = min(len(child.part), len(ids) - at)
                differ = np.flatnonzero(child.part[:most] != ids[at:at + most])
                same = int(differ[0]) if len(differ) else most
                if same < len(child.part):  # split where the two ways part
                    upper = _Node(child.part[:same])
                    upper.least, upper.most, upper.group = child.least, child.most, child.group
                    child.part = child.part[same:]
                    upper.next[int(child.part[0])] = child
                    child = node.next[first] = upper
                at += same
            node = child
            self._note(node, size, me)
        node.ends.append((me, size))
