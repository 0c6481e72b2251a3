"""As-of and interval joins against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from salescope.operators import asof
from salescope.operators.intervals import moments_in_spans

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _plain_preceding(rows):
    for event_id, ts, user, kind in rows:
        found = [(-p[1].timestamp(), p[0], p[3]) for p in rows
                 if None not in (ts, user, kind, p[1], p[3]) and p[2] == user
                 and p[1] < ts and p[3] != kind]
        late, i, k = min(found, default=(None, None, None))
        yield event_id, user, kind, i, k, None if late is None else round(ts.timestamp() + late, 3)


@pytest.mark.parametrize("kinds, slices", [("ab", 6), ("aab", 1), ("aaaaaaaaaaaaaaaaaaaabc", 7)])
def test_preceding_events_with_one_very_active_user(spark, kinds, slices):
    rng = random.Random(len(kinds))
    rows = [(i, rng.choice([None] + [DAY + dt.timedelta(milliseconds=500 * rng.randint(0, 300))] * 30),
             rng.choice([1, 1, 1, 1, 2, 3, None]), rng.choice([*kinds * 5, None])) for i in range(700)]
    rows += rows[:20]
    events = spark.createDataFrame(rows, "event_id long, ts timestamp, user_id long, event_type string")
    found = asof.preceding_events(events, slices).collect()
    got = [(*r[:5], None if r[5] is None else round(r[5], 3)) for r in found]
    assert sorted(got, key=str) == sorted(_plain_preceding(rows), key=str)


@pytest.mark.parametrize("strict", [True, False])
def test_asof_join_of_two_tables(spark, strict):
    rng = random.Random(3)

    def table(n):
        return [(rng.choice(["x", "x", "y", None]), DAY + dt.timedelta(seconds=rng.randint(0, 90)), i)
                for i in range(n)]

    left, right = table(200), table(60)
    joined = asof.asof_join(spark.createDataFrame(left, "k string, t timestamp, id int"),
                            spark.createDataFrame(right, "k string, t timestamp, price int"),
                            "k", "t", "quote", strict, 5).collect()
    prices = {r.id: r.quote and r.quote.price for r in joined}
    assert len(joined) == len(left)
    for key, at, i in left:
        fits = [(-t.timestamp(), p) for k, t, p in right
                if k is not None and k == key and (t < at or t == at and not strict)]
        assert prices[i] == min(fits, default=(0, None))[1]


def test_moments_meet_every_span_that_holds_them(spark):
    rng = random.Random(8)
    spans = [(rng.choice("ab"), i, s, s + rng.choice([0, 1, 3, 4, 5, 16, 17, 700, 10**12]))
             for i, s in enumerate(rng.randint(-900, 900) for _ in range(300))]
    spans += [("a", 900, None, 5), ("a", 901, 5, None), (None, 902, -9999, 9999)]
    moments = [(rng.choice(["a", "b", None]), i, rng.randint(-1000, 1000)) for i in range(80)]
    moments.append(("a", 99, None))
    joined = moments_in_spans(spark.createDataFrame(moments, "k string, m int, at long"),
                              spark.createDataFrame(spans, "k string, s int, a long, b long"),
                              "k", "at", "a", "b")
    assert "NestedLoop" not in joined._jdf.queryExecution().executedPlan().toString()
    expected = [(m, s) for k, m, at in moments for j, s, a, b in spans
                if k is not None and k == j and None not in (a, b, at) and a <= at < b]
    assert sorted((r.m, r.s) for r in joined.collect()) == sorted(expected)
