"""A hierarchical navigable small-world graph over the vectors of one shard.

Every layer links its vectors to a few diverse neighbours; each layer holds a
sixteenth of the one below. A search walks down from the top, keeping a beam of
the best vectors seen. All steps run for a block of queries at once.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
BUILD_BEAM = 64
LAYER_SHARE = 16
BLOCK = 512
WIDEST = 128
#: Neighbour lists thinned at a time.
THINNED = 128
#: Beam members followed per step.
FOLLOWED = 4


def _best(similarity: np.ndarray, width: int) -> np.ndarray:
    """Columns of the ``width`` highest values of each row, highest first."""
    width = min(width, similarity.shape[1])
    top = np.argpartition(-similarity, width - 1, axis=1)[:, :width]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(similarity, top, 1), axis=1, kind="stable"), 1)


def _similarities(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    # Most places are empty once a walk has seen its surroundings.
    row, column = np.nonzero(ids >= 0)
    found = np.full(ids.shape, -np.inf)
    found[row, column] = np.einsum("ij,ij->i", vectors[ids[row, column]], queries[row])
    return found


def _unrepeated(ids: np.ndarray) -> np.ndarray:
    ids = np.sort(ids, axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    return ids


class SmallWorld:
    """Built over unit vectors in random order; ``layers`` run from the top to the full one."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        sizes = [len(vectors)]
        while sizes[-1] > BUILD_BEAM:
            sizes.append(-(-sizes[-1] // LAYER_SHARE))
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            self._add_layer(size)

    def _add_layer(self, size: int) -> None:
        links = np.full((size, 2 * LINKS), -1, dtype=np.int64)
        above, done = list(self.layers), 0
        self.layers.append(links)
        while done < size:
            new = np.arange(done, min(size, done + min(BLOCK, max(done, BUILD_BEAM))))
            queries = self.vectors[new]
            # Vectors added together see each other directly.
            peers = np.where(np.eye(len(new), dtype=bool), -np.inf, queries @ queries.T)
            near = new[_best(peers, LINKS)]
            near[np.take_along_axis(peers, near - done, 1) == -np.inf] = -1
            if done:
                entry = self._descend(queries, above)
                near = np.hstack([near, self._beam(links[:done], queries, np.where(entry < done, entry, 0), BUILD_BEAM)[0]])
            links[new, :LINKS] = self._diverse(new, near, LINKS)
            self._link_back(links, new)
            done = new[-1] + 1

    def _diverse(self, centres: np.ndarray, near: np.ndarray, limit: int) -> np.ndarray:
        """Of each row's candidates, those closer to the centre than to any one taken before, then the closest rest."""
        blocks = range(0, max(len(near), 1), THINNED)
        return np.concatenate([self._thinned(centres[at : at + THINNED], near[at : at + THINNED], limit) for at in blocks])

    def _thinned(self, centres: np.ndarray, near: np.ndarray, limit: int) -> np.ndarray:
        near = _unrepeated(near)
        similarity = _similarities(self.vectors, near, self.vectors[centres])
        order = _best(similarity, near.shape[1])
        near, similarity = np.take_along_axis(near, order, 1), np.take_along_axis(similarity, order, 1)
        # All candidates of a row are compared with each other at once, so each vector is fetched only once.
        vectors = self.vectors[near]
        between = vectors @ vectors.transpose(0, 2, 1)
        closest, count = np.full(near.shape, -np.inf), np.zeros(len(near), dtype=np.int64)
        rank = np.full(near.shape, np.inf)
        for k in range(near.shape[1]):
            good = (near[:, k] >= 0) & (similarity[:, k] > closest[:, k]) & (count < limit)
            closest[good] = np.maximum(closest[good], between[good, k])
            count += good
            rank[:, k] = np.where(good, k, near.shape[1] + k)
        rank[near < 0] = np.inf
        chosen = np.argsort(rank, axis=1)[:, :limit]
        out = np.take_along_axis(near, chosen, 1)
        return np.pad(out, ((0, 0), (0, limit - out.shape[1])), constant_values=-1)

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Let the chosen neighbours know the new vectors, thinning lists that overflow."""
        to, source = links[new, :LINKS].ravel(), np.repeat(new, LINKS)
        to, source = to[to >= 0], source[to >= 0]
        closeness = np.einsum("ij,ij->i", self.vectors[to], self.vectors[source])
        order = np.lexsort((-closeness, to))
        to, source = to[order], source[order]
        nodes, first, count = np.unique(to, return_index=True, return_counts=True)
        turn = np.arange(len(to)) - np.repeat(first, count)
        incoming = np.full((len(nodes), 2 * LINKS), -1)
        fits = turn < 2 * LINKS
        incoming[np.repeat(np.arange(len(nodes)), count)[fits], turn[fits]] = source[fits]
        links[nodes] = self._diverse(nodes, np.hstack([links[nodes], incoming]), 2 * LINKS)

    def _descend(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        entry = np.zeros((len(queries), 1), dtype=np.int64)
        for links in layers:
            entry = self._beam(links, queries, entry, FOLLOWED)[0]
            entry = np.where(entry >= 0, entry, entry[:, :1])
        return entry

    def _beam(self, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` best vectors that a walk over one layer finds for each query, and their similarities."""
        row = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(links) + 1), dtype=bool)
        seen[:, -1] = True
        ids = _unrepeated(entry)
        seen[row, ids] = True
        similarity = _similarities(self.vectors, ids, queries)
        followed = ids < 0
        while not followed.all():
            next_ = _best(np.where(followed, -np.inf, similarity), FOLLOWED)
            near = np.where(np.take_along_axis(followed, next_, 1), -1, np.take_along_axis(ids, next_, 1))
            np.put_along_axis(followed, next_, True, 1)
            near = np.where(near[:, :, None] >= 0, links[near], -1).reshape(len(queries), -1)
            near = _unrepeated(np.where(seen[row, near], -1, near))
            seen[row, near] = True
            ids = np.hstack([ids, near])
            similarity = np.hstack([similarity, _similarities(self.vectors, near, queries)])
            followed = np.hstack([followed, near < 0])
            keep = _best(similarity, width)
            ids, similarity, followed = (np.take_along_axis(x, keep, 1) for x in (ids, similarity, followed))
        return ids, similarity

    def above(self, queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) of at least the given similarity; beams widen while all they hold is that similar.

        A query that would need a beam of more than ``WIDEST`` is compared with all vectors, which is then cheaper.
        """
        found_query, found_vector = [], []
        for at in range(0, len(queries), BLOCK):
            waiting, beam = np.arange(at, min(at + BLOCK, len(queries))), width
            entry = self._descend(queries[waiting], self.layers[:-1])
            while len(waiting):
                ids, similarity = self._beam(self.layers[-1], queries[waiting], entry, beam)
                hit = similarity >= least
                full = hit.all(axis=1) & (beam < len(self.vectors))
                query, column = np.nonzero(hit & ~full[:, None])
                found_query.append(waiting[query])
                found_vector.append(ids[query, column])
                waiting, entry, beam = waiting[full], ids[full], beam * 4
                if beam > max(width, WIDEST):
                    for few in np.array_split(waiting, -(-len(waiting) // 64) or 1):
                        query, vector = np.nonzero(queries[few] @ self.vectors.T >= least)
                        found_query.append(few[query])
                        found_vector.append(vector)
                    break
        return np.concatenate(found_query), np.concatenate(found_vector)
