"""A hierarchical navigable small-world graph over the vectors of one shard.

Every vector is on the ground layer, each sixteenth also on the next, and so on. Vectors link to
near ones in varied directions. A search starts from the few at the top and follows links
towards the query, layer by layer, keeping a beam of the best seen. All steps handle many
vectors at once in numpy; vectors are inserted in growing batches.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
SPARSER = 16
BUILD_BEAM = 48
QUERIES_AT_ONCE = 256
STEPS_AT_ONCE = 4


def _top(scores: np.ndarray, n: int) -> np.ndarray:
    """Columns of the n largest per row, largest first."""
    if n < scores.shape[1]:
        part = np.argpartition(-scores, n, axis=1)[:, :n]
    else:
        part = np.tile(np.arange(scores.shape[1]), (len(scores), 1))
    return np.take_along_axis(part, np.argsort(-np.take_along_axis(scores, part, 1), axis=1, kind="stable"), 1)


class Graph:
    """``units``: the vectors, scaled to length one."""

    def __init__(self, units: np.ndarray):
        self.units = units
        order = np.random.default_rng(0).permutation(len(units))
        self.layers = []
        while True:
            self.layers.append((order, np.full((len(units), 2 * LINKS), -1)))
            if len(order) <= SPARSER * 4:
                break
            order = order[: -(-len(order) // SPARSER)]
        self.top = order
        for level in range(len(self.layers) - 1, -1, -1):
            self._build(level)

    def _build(self, level: int) -> None:
        order, links = self.layers[level]
        done = min(len(order), 2 * LINKS)
        self._connect(links, order[:done], np.tile(order[:done], (done, 1)))
        while done < len(order):
            new = order[done : done + max(LINKS, min(done, 2000))]
            starts = self._entry(self.units[new], level)
            # The first vectors inserted are all linked with each other, so they are safe starts too.
            near, _ = self._beam(self.units[new], links, np.concatenate([starts, np.tile(order[:4], (len(new), 1))], 1), BUILD_BEAM)
            self._connect(links, new, near)
            done += len(new)

    def _connect(self, links: np.ndarray, rows: np.ndarray, near: np.ndarray) -> None:
        """Link rows to some of ``near``, and those back, at most 2 x LINKS each."""
        links[rows, :LINKS] = self._varied(rows, near, LINKS)
        a, b = np.repeat(rows, LINKS), links[rows, :LINKS].ravel()
        a, b = a[b >= 0], b[b >= 0]
        order = np.argsort(b, kind="stable")
        a, b = a[order], b[order]
        ends, first, many = np.unique(b, return_index=True, return_counts=True)
        for at in range(0, len(ends), QUERIES_AT_ONCE):
            some, width = slice(at, at + QUERIES_AT_ONCE), min(int(many[at : at + QUERIES_AT_ONCE].max()), 4 * LINKS)
            k = first[some][:, None] + np.arange(width)
            back = np.where(np.arange(width) < many[some][:, None], a[np.minimum(k, len(a) - 1)], -1)
            links[ends[some]] = self._varied(ends[some], np.concatenate([links[ends[some]], back], 1), 2 * LINKS)

    def _varied(self, rows: np.ndarray, near: np.ndarray, n: int) -> np.ndarray:
        """Up to n of ``near`` per row: the nearest ones that aren't nearer to one already taken,
        then the nearest of the rest."""
        out = np.full((len(rows), n), -1)
        for at in range(0, len(rows), QUERIES_AT_ONCE):
            row, ids = rows[at : at + QUERIES_AT_ONCE], near[at : at + QUERIES_AT_ONCE]
            ids = np.sort(ids, axis=1)
            repeated = np.concatenate([np.zeros((len(ids), 1), bool), ids[:, 1:] == ids[:, :-1]], 1)
            vectors = self.units[ids]
            score = np.einsum("qd,qmd->qm", self.units[row], vectors)
            score[repeated | (ids < 0) | (ids == row[:, None])] = -np.inf
            by = np.argsort(-score, axis=1, kind="stable")
            ids, score = np.take_along_axis(ids, by, 1), np.take_along_axis(score, by, 1)
            vectors = np.take_along_axis(vectors, by[:, :, None], 1)
            among = vectors @ vectors.transpose(0, 2, 1)
            taken = np.zeros(ids.shape, bool)
            for m in range(ids.shape[1]):
                blocked = (taken & (among[:, m] > score[:, m, None])).any(1)
                taken[:, m] = ~blocked & (score[:, m] > -np.inf) & (taken.sum(1) < n)
            rank = np.argsort(~taken, axis=1, kind="stable")[:, :n]
            chosen = np.take_along_axis(np.where(score > -np.inf, ids, -1), rank, 1)
            out[at : at + QUERIES_AT_ONCE, : chosen.shape[1]] = chosen
        return out

    def _entry(self, queries: np.ndarray, level: int) -> np.ndarray:
        """A few near vectors to start from on a layer, found on the layers above."""
        starts = self.top[_top(queries @ self.units[self.top].T, min(4, len(self.top)))]
        for above in range(len(self.layers) - 1, level, -1):
            starts, _ = self._beam(queries, self.layers[above][1], starts, 8)
        return starts

    def _beam(self, queries: np.ndarray, links: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        parts = [self._beam_some(queries[i : i + QUERIES_AT_ONCE], links, starts[i : i + QUERIES_AT_ONCE], width) for i in range(0, len(queries), QUERIES_AT_ONCE)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _beam_some(self, queries: np.ndarray, links: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids (-1: none) and cosines of the beam that following links from ``starts`` ends with."""
        n = len(queries)
        seen = np.zeros((n, len(self.units) + 1), bool)  # the last column is for "none"
        ids, score, open_ = np.full((n, width), -1), np.full((n, width), -np.inf), np.zeros((n, width), bool)
        rows, new = np.arange(n), starts
        while len(rows):
            new = np.sort(new, axis=1)
            fresh = (new >= 0) & ~seen[rows[:, None], new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            seen[rows[:, None], new] = True
            near = np.where(fresh, np.einsum("qd,qmd->qm", queries[rows], self.units[new]), -np.inf)
            every = np.concatenate([score[rows], near], 1)
            best = _top(every, width)
            ids[rows] = np.take_along_axis(np.concatenate([ids[rows], np.where(fresh, new, -1)], 1), best, 1)
            score[rows] = np.take_along_axis(every, best, 1)
            open_[rows] = np.take_along_axis(np.concatenate([open_[rows], fresh], 1), best, 1)
            rows = rows[open_[rows].any(1)]
            step = np.argsort(~open_[rows], axis=1, kind="stable")[:, :STEPS_AT_ONCE]  # the best open ones
            going = np.take_along_axis(open_[rows], step, 1)
            from_ = np.where(going, np.take_along_axis(ids[rows], step, 1), -1)
            new = np.where((from_ >= 0)[:, :, None], links[from_], -1).reshape(len(rows), step.shape[1] * links.shape[1])
            open_[rows[:, None], step] = False
        return ids, score

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of about the ``width`` nearest vectors per query, nearest first."""
        return self._beam(queries, self.layers[0][1], self._entry(queries, 0), width)
