"""The small-world graph: how much it reads while it is built, and what it finds."""

import numpy as np

from viewtally.llm.smallworld import SmallWorld


class Counted(np.ndarray):
    """Vectors that count how many of them are fetched."""

    fetched = None

    def __getitem__(self, key):
        found = super().__getitem__(key)
        if self.fetched is not None:
            self.fetched += found.size // self.shape[1]
        return found.view(np.ndarray)


def test_building_fetches_few_vectors_for_each_one_added():
    vectors = np.random.default_rng(1).standard_normal((1_500, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    counted = vectors.view(Counted)
    counted.fetched = 0
    world = SmallWorld(counted)
    assert counted.fetched < 5_000 * len(vectors)
    query, vector = SmallWorld.above(world, vectors, 0.95, 32)
    want = np.argwhere(vectors @ vectors.T >= 0.95)
    assert len(set(zip(query, vector, strict=True)) & set(map(tuple, want))) >= 0.99 * len(want)
