"""A prefix tree of ordered sets that finds all stored sets similar to a given one."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

# Longer runs of elements are split over a chain of nodes, so that a search can give up inside them.
RUN = 64


@dataclass
class Node:
    run: np.ndarray                       # elements between the parent and here
    depth: int                            # elements from the root to the end of the run
    shortest: int                         # sizes of the sets that pass through here
    longest: int
    ends: list[int] = field(default_factory=list)
    children: list["Node"] = field(default_factory=list)


class PrefixTree:
    """Sets are sorted arrays of one global order; sets with equal beginnings share nodes.

    ``similar`` walks the tree once per query and carries the overlap counted so
    far, so a shared beginning is compared once. It leaves a subtree when what
    remains of both sets can no longer bring any set below it to the threshold.
    """

    def __init__(self, sets: list[np.ndarray], num: int, den: int):
        self.num, self.den = num, den
        self.sizes = [len(s) for s in sets]
        order = sorted((i for i in range(len(sets)) if len(sets[i])), key=lambda i: sets[i].astype(">u8").tobytes())
        self.root = Node(np.empty(0, np.uint64), 0, 0, 0)
        work = [(self.root, order)]
        while work:
            parent, members = work.pop()
            at = parent.depth
            rest = []
            for i in members:
                (parent.ends if self.sizes[i] == at else rest).append(i)
            begin = 0
            while begin < len(rest):
                head = sets[rest[begin]]
                end = begin + 1
                while end < len(rest) and sets[rest[end]][at] == head[at]:
                    end += 1
                group = rest[begin:end]
                # Members are sorted, so the first and last share the fewest elements.
                last = sets[group[-1]]
                most = min(len(head), len(last), at + RUN)
                differ = np.flatnonzero(head[at:most] != last[at:most])
                stop = at + int(differ[0]) if len(differ) else most
                sizes = [self.sizes[i] for i in group]
                child = Node(head[at:stop], stop, min(sizes), max(sizes))
                parent.children.append(child)
                work.append((child, group))
                begin = end

    def enough(self, overlap: int, a: int, b: int) -> bool:
        """Whether sets of sizes a and b with this overlap reach the threshold."""
        return self.den * overlap >= self.num * (a + b - overlap)

    def similar(self, query: np.ndarray) -> list[int]:
        """Indexes of the stored sets whose Jaccard similarity to ``query`` is at least num / den."""
        found, size = [], len(query)
        work = [(child, 0) for child in self.root.children] if size else []
        while work:
            node, overlap = work.pop()
            at = np.searchsorted(query, node.run)
            overlap += int(np.count_nonzero(query[np.minimum(at, size - 1)] == node.run))
            ahead = size - int(at[-1])
            most = overlap + min(ahead, node.longest - node.depth)
            if not self.enough(most, size, max(node.shortest, most)):
                continue
            found += [i for i in node.ends if self.enough(overlap, size, self.sizes[i])]
            work += [(child, overlap) for child in node.children]
        return found
