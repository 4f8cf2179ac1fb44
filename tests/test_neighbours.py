"""The nearest rows equal a comparison of all pairs, however rows are spread over cells and pieces."""

import math
import random

import pytest

from drivescore.operators.neighbours import nearest_rows

TABLE = "id long, values array<double>"


def plain_nearest(queries, rows, k):
    def apart(a, b):
        gaps = [(x is None) != (y is None) if x is None or y is None else x - y for x, y in zip(a, b)]
        return round(math.sqrt(sum(g * g for g in gaps)), 9)

    out = set()
    for q, at in queries:
        found = sorted((apart(at, other), r) for r, other in rows)[:k]
        out |= {(q, place, r, distance) for place, (distance, r) in enumerate(found, 1)}
    return out


def made_up_rows(n, seed):
    """A third of all rows are copies, most others stand in tight groups, and some values are missing."""
    rng = random.Random(seed)
    centres = [[rng.random() for _ in range(4)] for _ in range(6)]
    rows = []
    for i in range(n):
        at = [0.5, 0.5, None, 0.5] if i % 3 == 0 else [
            None if rng.random() < 0.05 else min(1.0, max(0.0, c + rng.gauss(0, 0.03))) for c in rng.choice(centres)]
        rows.append((i, at))
    return rows


@pytest.mark.parametrize("n, landmarks, piece", [(300, 20, 15), (300, 3, 1000), (4, 20, 15), (0, 20, 15)])
def test_nearest_rows_equal_all_pairs(spark, n, landmarks, piece):
    queries, rows = made_up_rows(90, seed=1), made_up_rows(n, seed=2)
    got = nearest_rows(spark.createDataFrame(queries, TABLE), spark.createDataFrame(rows, TABLE), 5,
                       landmarks=landmarks, piece=piece).collect()
    assert len(got) == 90 * min(n, 5)
    assert {tuple(r) for r in got} == plain_nearest(queries, rows, 5)
