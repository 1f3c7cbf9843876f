"""Similarity join of sets through a prefix tree held in numpy arrays."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start:end``, one range after the other."""
    size = end - start
    total = np.cumsum(size)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(start - total + size, size)


class SetTrie:
    """A prefix tree over sets whose members are put in one order for all.

    Members found in more sets come first, so that similar sets share a path;
    members of a single set can't overlap and only count in the set's size.
    Sets are numbered in the order of their paths: a subtree holds the sets
    ``low:high``. Nodes are numbered level by level, so that the children of
    a node are neighbours.
    """

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        values, member, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(values), np.int64)
        rank[np.argsort(-count, kind="stable")] = np.arange(len(values))
        self.n_members = int((count > 1).sum())
        member = rank[member]
        paths = [np.sort(p[p < self.n_members]) for p in np.split(member, np.cumsum(sizes)[:-1])]
        self.order = sorted(range(len(sets)), key=lambda k: paths[k].astype(">u4").tobytes())
        self.paths = [paths[k] for k in self.order]
        self.sizes = sizes[self.order]
        self._build()

    def _build(self) -> None:
        parent, low, start, end = [-1], [0], [0], [0]  # a node's edge is the part start:end of the path of set low
        stack = [0]
        leaf = [0] * len(self.paths)
        for k, path in enumerate(self.paths):
            shared = 0
            if k:
                last = self.paths[k - 1]
                n = min(len(last), len(path))
                same = last[:n] == path[:n]
                shared = n if same.all() else int(same.argmin())
            below = None
            while end[stack[-1]] > shared or (len(stack) > 1 and stack[-1] == leaf[k - 1]):
                below = stack.pop()
            if end[stack[-1]] < shared:  # the shared part ends inside an edge: split it
                node = len(parent)
                parent.append(stack[-1])
                low.append(low[below])
                start.append(end[stack[-1]])
                end.append(shared)
                parent[below], start[below] = node, shared
                stack.append(node)
            leaf[k] = len(parent)
            parent.append(stack[-1])
            low.append(k)
            start.append(shared)
            end.append(len(path))
            stack.append(leaf[k])
        children = [[] for _ in parent]
        for node, p in enumerate(parent):
            if p >= 0:
                children[p].append(node)
        line = [0]
        for node in line:
            line.extend(children[node])
        line = np.array(line)
        n_children = np.array([len(c) for c in children])[line]
        self.child_end = 1 + np.cumsum(n_children)
        self.child = self.child_end - n_children
        self.low = np.array(low)[line]
        high = np.full(len(line), -1)
        is_leaf = n_children == 0
        high[is_leaf] = self.low[is_leaf] + 1
        place = np.empty(len(line), int)
        place[line] = np.arange(len(line))
        up = np.append(-1, place[np.array(parent)[line][1:]])
        smallest, largest = np.full(len(line), 1 << 60), np.zeros(len(line), int)
        smallest[is_leaf] = largest[is_leaf] = self.sizes[self.low[is_leaf]]
        longest = np.where(is_leaf, np.array(end)[line], 0)
        for node in range(len(line) - 1, 0, -1):
            p = up[node]
            high[p] = max(high[p], high[node])
            smallest[p] = min(smallest[p], smallest[node])
            largest[p] = max(largest[p], largest[node])
            longest[p] = max(longest[p], longest[node])
        self.high, self.smallest, self.largest, self.is_leaf = high, smallest, largest, is_leaf
        edge_end = np.array(end)[line]
        self.left = longest - edge_end  # members that the longest path below still adds
        sizes = edge_end - np.array(start)[line]
        self.edge_end = np.cumsum(sizes)
        self.edge = self.edge_end - sizes
        self.edges = np.concatenate([self.paths[k][a:b] for k, a, b in zip(self.low, np.array(start)[line], edge_end)])

    def links(self, num: int, den: int) -> list[tuple[int, int]]:
        """Pairs of sets that join all sets reachable by links, a forest: no pair that links known groups again.

        Two sets link when ``den * |a & b| >= num * |a | b|``. For each set,
        the tree is walked level by level: a node's overlap is its parent's
        and that of its own edge. A subtree is left when what remains on
        either side can't reach the overlap needed, when its sizes can't fit,
        or when all its sets are in the same group as the one at hand.
        """
        group = np.arange(len(self.paths))
        found = []
        inside = np.zeros(self.n_members, bool)
        for k, path in enumerate(self.paths):
            size = self.sizes[k]
            others = np.append(0, np.cumsum(group != group[k]))
            inside[path] = True
            nodes = np.arange(self.child[0], self.child_end[0])
            overlap = np.zeros(len(nodes), int)
            while len(nodes):
                keep = (self.high[nodes] > k + 1) & (others[self.high[nodes]] > others[np.maximum(self.low[nodes], k + 1)])
                keep &= (den * self.largest[nodes] >= num * size) & (den * size >= num * self.smallest[nodes])
                nodes, overlap = nodes[keep], overlap[keep]
                if not len(nodes):
                    break
                hits = np.append(0, np.cumsum(inside[self.edges[_ranges(self.edge[nodes], self.edge_end[nodes])]]))
                cuts = np.append(0, np.cumsum(self.edge_end[nodes] - self.edge[nodes]))
                overlap = overlap + hits[cuts[1:]] - hits[cuts[:-1]]
                most = overlap + np.minimum(len(path) - overlap, self.left[nodes])
                needed = np.maximum(self.smallest[nodes], -(-num * size // den))
                keep = (den + num) * most >= num * (size + needed)
                nodes, overlap = nodes[keep], overlap[keep]
                done = self.low[nodes[self.is_leaf[nodes]]]
                for other in done[np.unique(group[done], return_index=True)[1]]:
                    if group[other] != group[k]:
                        found.append((self.order[k], self.order[other]))
                        group[group == group[other]] = group[k]
                inner = ~self.is_leaf[nodes]
                nodes, overlap = nodes[inner], overlap[inner]
                overlap = np.repeat(overlap, self.child_end[nodes] - self.child[nodes])
                nodes = _ranges(self.child[nodes], self.child_end[nodes])
            inside[path] = False
        return found
