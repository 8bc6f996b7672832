"""First-wins and latest-wins agree with a brute-force pandas version on generated rows."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aircast.operators.dedupe import first_wins, latest_wins

T0 = dt.datetime(2025, 1, 1)

rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 3), st.integers(0, 2),
              st.sampled_from(["f1", "f2"]), st.integers(1, 3),
              st.one_of(st.none(), st.floats(-5, 600, allow_nan=False, width=32))),
    min_size=1, max_size=25)


def frame(spark, data):
    recs = [(w, d, T0 + dt.timedelta(hours=h), f, line, v) for w, d, h, f, line, v in data]
    return spark.createDataFrame(recs, "ward string, day int, at timestamp, file string, line int, v double")


def brute_first(data):
    best = {}
    for w, d, h, f, line, v in data:
        order = (h, f, line, (v is not None, v if v is not None else 0.0))
        if (w, d) not in best or order < best[(w, d)][0]:
            best[(w, d)] = (order, v)
    return {k: val for k, (_o, val) in best.items()}


def brute_latest(data):
    best = {}
    for w, d, h, f, line, v in data:
        # Latest (at, file) wins; ties go to the smallest value, NULL first.
        key = (h, f)
        tie = (v is not None, v if v is not None else 0.0)
        cur = best.get(w)
        if cur is None or key > cur[0] or (key == cur[0] and tie < cur[1]):
            best[w] = (key, tie, v)
    return {k: val for k, (_a, _b, val) in best.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_first_wins_matches_brute_force(spark, data):
    out = first_wins(frame(spark, data), ["ward", "day"], ["at", "file", "line"], ["v"]).collect()
    got = {(r.ward, r.day): r.v for r in out}
    assert got == brute_first(data)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_latest_wins_matches_brute_force(spark, data):
    out = latest_wins(frame(spark, data), ["ward"], ["at", "file"], ["v"]).collect()
    got = {r.ward: r.v for r in out}
    assert got == brute_latest(data)
    assert len(out) == len(pd.Series([d[0] for d in data]).drop_duplicates())


def test_first_wins_deals_rows_before_it_sorts_them(spark):
    plan = first_wins(frame(spark, [("A", 0, 0, "f1", 1, 1.0)]), ["ward", "day"], ["at", "file", "line"], ["v"])
    above, below = plan._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
    assert "Aggregate" in above and "Aggregate" not in below and "Sort" not in below
