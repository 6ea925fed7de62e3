"""Spaced times and the panes built on them, against a plain walk."""

import random

import pytest

from kestrel.operators.spacing import spaced_times


def walk(times, gap):
    taken = []
    for t in sorted(times):
        if not taken or t - taken[-1] >= gap:
            taken.append(t)
    return taken


@pytest.mark.parametrize("gap", [1, 7, 60])
def test_equals_a_walk(spark, gap):
    rng = random.Random(gap)
    groups = {"": [0], "dense": list(range(-200, 900)), "repeats": [5] * 9, "edges": [0, gap - 1, gap, 2 * gap, 2 * gap + 1, 3 * gap],
              "far": [9223372036854775000 - 3 * gap, 9223372036854775000 - gap]}
    groups |= {f"g{k}": [rng.randrange(3000) for _ in range(rng.choice([2, 40, 700]))] for k in range(12)}
    rows = [(g, t) for g, times in groups.items() for t in times]
    rng.shuffle(rows)
    got = {}
    for r in spaced_times(spark.createDataFrame(rows, "group string, at long"), gap).collect():
        got.setdefault(r.group, []).append(r.at)
    assert {g: sorted(t) for g, t in got.items()} == {g: walk(t, gap) for g, t in groups.items()}


def test_no_times(spark):
    assert spaced_times(spark.createDataFrame([], "group string, at long"), 60).count() == 0
