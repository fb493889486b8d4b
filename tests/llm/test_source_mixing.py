"""The source mix against targets worked out by hand, and how near it comes to them."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from adcredit.llm.source_mixing import document_source_mix, land


def _targets(sizes: dict, weights=(5, 2, 1), most: int = 3) -> dict:
    """Shares all words by weight; full sources are taken out one after another and the rest is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, targets = sum(sizes.values()), {}
    while len(targets) < len(names):
        open_ = [name for name in names if name not in targets]
        share = left / sum(weight[name] for name in open_)
        full = [name for name in open_ if weight[name] * share > most * sizes[name]]
        if not full:
            return targets | {name: weight[name] * share for name in open_}
        for name in full:
            targets[name] = most * sizes[name]
            left -= targets[name]
    return targets


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_every_source_comes_near_its_target(spark, data_root, which):
    tables = str(data_root / which)
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source").collect()}
    sizes, taken, targets = Counter(), Counter(), defaultdict(set)
    for r in document_source_mix(spark, tables).collect():
        name = source[r.doc_id]
        sizes[name] += r.size
        taken[name] += r.taken
        targets[name].add(r.target)
        assert r.taken <= 3 * r.size
    expected = _targets(sizes)
    assert {name: min(t) for name, t in targets.items()} == pytest.approx(expected)
    for name, target in expected.items():
        assert taken[name] == pytest.approx(target, rel=0.01)


def test_last_step_comes_near_the_sum_that_chances_stand_for():
    rng = np.random.default_rng(3)
    for _ in range(50):
        sizes = rng.integers(0, 3000, 60).astype(float)
        chances = rng.integers(0, 2, 60).astype(float)
        chances[[4, 9]] = rng.random(2)
        settled = land(sizes, chances)
        assert set(settled) <= {0.0, 1.0}
        assert abs(sizes @ settled - sizes @ chances) <= 20
    assert land(np.array([7.0]), np.array([0.4])).tolist() == [0.0]
    assert land(np.array([]), np.array([])).tolist() == []
