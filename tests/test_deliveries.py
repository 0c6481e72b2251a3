"""Deliveries of a table compared and kept as history.  All rows are made up for the tests."""

from __future__ import annotations

import random

from salescope.operators.snapshots import changes
from salescope.sources.history import history, take_in

SCHEMA = "id string, a string, b string"


def _made_up(rng):
    return [(rng.choice([None, *"pqrstuvw"]), rng.choice([None, "", "1"]), rng.choice([None, "x"]))
            for _ in range(rng.randint(0, 9))]


def test_changes_equal_a_comparison_of_value_sets(spark):
    rng = random.Random(1)
    for _ in range(6):
        sides = [_made_up(rng), _made_up(rng)]
        sets = [{k: [{r[i] for r in rows if r[0] == k} for i in (1, 2)] for k in {r[0] for r in rows}}
                for rows in sides]
        expected = {}
        for k in sets[0].keys() | sets[1].keys():
            if k not in sets[0] or k not in sets[1]:
                expected[k] = ("removed" if k in sets[0] else "added", [])
            elif sets[0][k] != sets[1][k]:
                expected[k] = ("changed", [c for c, x, y in zip("ab", sets[0][k], sets[1][k]) if x != y])
        found = changes(*[spark.createDataFrame(rows, SCHEMA) for rows in sides], "id", ["a", "b"]).collect()
        assert {r.id: (r.change, r.changed_columns) for r in found} == expected
        assert len(found) == len(expected)


def test_history_says_when_each_version_began_and_ended(spark, scratch_dir):
    old, new, other = ("1", "a", None), ("1", "b", None), (None, None, None)
    deliveries = {1: [old, old, other], 2: [new, other], 5: [old], 6: []}
    assert history(spark, scratch_dir) is None
    for number, rows in deliveries.items():
        frame = spark.createDataFrame(rows, SCHEMA)
        assert take_in(frame, scratch_dir, number)
        assert not take_in(frame, scratch_dir, number)
    # What a write leaves that was stopped before it was complete is no delivery.
    spark.createDataFrame([new], SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch_dir}/delivery=7.x")
    found = history(spark, scratch_dir).select("id", "a", "b", "began_with", "ended_with").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(*old, 1, 2), (*other, 1, 5), (*new, 2, 5), (*old, 5, 6)], key=str)
