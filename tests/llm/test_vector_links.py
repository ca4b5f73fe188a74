"""Linked vectors against all pairs compared. All vectors are made up."""

import numpy as np
import pytest
from playmart.llm import vector_links
from playmart.llm.vector_links import linked_vectors


def plain(vectors: dict[int, list | None], cosine: float) -> dict[int, tuple[int, int]]:
    """Every row's links and component, from all pairs."""
    good = {k: np.array(v, float) for k, v in vectors.items() if v and None not in v and np.isfinite(v).all() and np.any(v)}
    links, label = dict.fromkeys(vectors, 0), {k: k for k in vectors}
    for size in {len(v) for v in good.values()}:
        ids = np.array(sorted(k for k, v in good.items() if len(v) == size))
        x = np.array([good[k] for k in ids])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        linked = x @ x.T >= cosine
        np.fill_diagonal(linked, False)
        for k, row in zip(ids.tolist(), linked):
            links[k] = int(row.sum())
            names = {label[k]} | {label[j] for j in ids[row].tolist()}
            label = {j: min(names) if v in names else v for j, v in label.items()}
    return {k: (links[k], label[k]) for k in vectors}


def made_vectors() -> dict[int, list | None]:
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 24))
    near = np.repeat(base[:12], 12, 0) + rng.normal(size=(144, 24)) * np.tile(np.linspace(0.05, 0.4, 12), 12)[:, None]
    rows = [*base.tolist(), *near.tolist(), *base[:5].tolist(), *(base[3:6] * 1e-100).tolist(), *base[:4, :7].tolist(), *base[:2, :7].tolist()]
    odd = [None, [], [0.0] * 24, [None] * 24, [1.0] * 23 + [float("nan")], [float("inf")] * 24, [3.0], [2.0], [-2.0]]
    return dict(enumerate([*rows, *odd]))


@pytest.mark.parametrize("block", [4000, 6])
def test_links_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK_VECTORS", block)
    vectors = made_vectors()
    rows = spark.createDataFrame([(v, k, "x") for k, v in vectors.items()], "embedding array<double>, vec_id long, bucket string").repartition(3)
    found = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(rows, 0.9, recall=0.9999).collect()}
    assert found == plain(vectors, 0.9)


def test_pairs_near_the_limit_are_found(spark):
    rng = np.random.default_rng(4)
    base, other = (vector_links.unit(x) for x in rng.normal(size=(2, 1500, 64)))
    cosine = rng.uniform(0.94, 0.97, (1500, 1))
    near = cosine * base + np.sqrt(1 - cosine**2) * vector_links.unit(other - (other * base).sum(1, keepdims=True) * base)
    vectors = dict(enumerate([*base.tolist(), *near.tolist()]))
    want = plain(vectors, 0.95)
    found = {r.vec_id: r.n_links for r in linked_vectors(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")).collect()}
    assert all(found[k] <= n for k, (n, _) in want.items())
    assert sum(found.values()) >= 0.99 * sum(n for n, _ in want.values()) > 0


def test_repeated_and_unnamed_rows(spark):
    kind = "vec_id long, embedding array<float>"
    assert not linked_vectors(spark.createDataFrame([], kind)).collect()
    rows = [(4, [1.0, 0.0]), (4, [1.0, 0.0]), (None, [1.0, 0.0]), (None, [0.0, 1.0]), (2, [1.0, 0.01])]
    found = linked_vectors(spark.createDataFrame(rows, kind), recall=0.99999).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(4, 3, 2), (4, 3, 2), (None, 3, 2), (None, 0, None), (2, 3, 2)]))
