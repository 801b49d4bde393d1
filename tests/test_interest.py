"""Interest models: invariants the results must satisfy (the fitted numbers depend on the model)."""

import threading
import time

import numpy as np
import pytest

from cardpulse.operators.neighbours import near_neighbours
from cardpulse.plans.products import views


def test_neighbours_are_near(spark):
    """Chosen neighbours lie hardly farther away than the true nearest ones; repeated points count once."""
    rng = np.random.default_rng(1)
    points = np.round(np.concatenate([rng.normal(c, 0.4, (400, 4)) for c in (-2, 0, 2)]), 6)
    table = spark.createDataFrame(np.concatenate([points, points[:300]]).tolist(), "a double, b double, c double, d double")
    found = {tuple(r["at"]): r["near"] for r in near_neighbours(table, ["a", "b", "c", "d"]).collect()}
    assert len(found) >= 0.99 * len(points)
    chosen, true = [], []
    for p in points:
        if tuple(p) in found:
            d = np.sort(np.linalg.norm(points - p, axis=1))[1:]
            near = [np.linalg.norm(p - np.array(q)) for q in found[tuple(p)]]
            assert 0 < near[0] and near == sorted(near)
            chosen.append(np.mean(near))
            true.append(np.mean(d[:len(near)]))
    assert np.mean(chosen) < 1.25 * np.mean(true)
