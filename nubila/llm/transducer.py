"""Minimal acyclic transducers that map a sorted set of terms to their places in it.

States with the same continuations are one state, so common endings are stored
once.  Each arc carries how many terms come before those below it; the sum along a
term's path is its place in the set.  Many terms are looked up together, one byte
of all of them at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from os.path import commonprefix

import numpy as np


@dataclass(frozen=True)
class Transducer:
    """Arcs sorted by ``256 * state + byte``, with their next states and what they add to the place."""

    arcs: np.ndarray
    targets: np.ndarray
    adds: np.ndarray
    final: np.ndarray
    root: int

    def places(self, terms: list[bytes]) -> np.ndarray:
        """The place of each term among those of the transducer, -1 for others."""
        lengths = np.array([len(t) for t in terms], np.int64)
        data = np.frombuffer(b"".join(terms), np.uint8)
        firsts = np.cumsum(lengths) - lengths
        out = np.full(len(terms), -1, np.int64)
        alive, at = np.arange(len(terms)), 0
        states, places = np.full(len(terms), self.root, np.int64), np.zeros(len(terms), np.int64)
        while len(alive):
            ends = lengths[alive] == at
            accepted = ends & self.final[states]
            out[alive[accepted]] = places[accepted]
            alive, states, places = alive[~ends], states[~ends], places[~ends]
            if not len(alive) or not len(self.arcs):
                break
            arc = 256 * states + data[firsts[alive] + at]
            found = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            known = self.arcs[found] == arc
            alive, found = alive[known], found[known]
            states, places = self.targets[found].astype(np.int64), places[known] + self.adds[found] + self.final[states[known]]
            at += 1
        return out


def built(terms: list[bytes]) -> Transducer:
    """The transducer of terms in ascending order of their bytes, each once.

    A state is closed as soon as the terms have gone past it: an equal one that is
    closed already takes its place, otherwise it gets the next number.
    """
    closed: dict[tuple, int] = {}  # by whether a term ends there and its arcs
    below: list[int] = []  # terms from each closed state on
    open_states: list[list] = [[False, []]]
    before = b""

    def close() -> int:
        final, arcs = open_states.pop()
        key = (final, tuple(arcs))
        if key not in closed:
            closed[key] = len(closed)
            below.append(final + sum(below[target] for _, target in arcs))
        return closed[key]

    for term in [*terms, b""]:  # the last one closes all but the root
        shared = len(commonprefix((before, term)))
        while len(open_states) > shared + 1:
            byte, state = before[len(open_states) - 2], close()
            open_states[-1][1].append((byte, state))
        open_states += [[False, []] for _ in term[shared:]]
        open_states[-1][0] |= bool(term)
        before = term
    root = close()
    arcs, targets, adds = [], [], []
    for (_, out), state in closed.items():
        earlier = 0
        for byte, target in out:  # ascending, as the terms are
            arcs.append(256 * state + byte)
            targets.append(target)
            adds.append(earlier)
            earlier += below[target]
    return Transducer(
        np.array(arcs, np.int64), np.array(targets, np.int32), np.array(adds, np.int64), np.array([final for final, _ in closed]), root
    )
