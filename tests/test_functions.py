"""Scalar expressions: white space, dates, rounding, unordered pairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crease.functions import parse_ymd, ratio_half_up, strip_space, unordered_pair


def test_strip_space_removes_unicode_white_space_only_at_the_ends(spark):
    rows = [("　 Team 01\t\xa0",), ("  a  b ",), (None,), (" x\x1c",), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(strip_space("s")).collect()]
    assert got == ["Team 01", "a  b", None, "x", ""]
    assert got == [s.strip() if s is not None else None for (s,) in rows]


def test_parse_ymd_accepts_both_separators_and_short_fields(spark):
    rows = [("2020-04-05",), ("2020/4/5",), ("2020-02-30",), ("2021-02-29",), ("2020-2-29",),
            (" 2020-01-01",), ("20-01-01",), ("2020-13-01",), (None,), ("2020-01-1x",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_ymd("s")).collect()]
    assert got == [dt.date(2020, 4, 5), dt.date(2020, 4, 5), None, None, dt.date(2020, 2, 29),
                   None, None, None, None, None]


def test_ratio_half_up_rounds_halves_up_exactly(spark):
    rows = [(1, 3), (2, 3), (1, 32), (31, 32), (0, 5), (5, 0), (None, 3), (1, 8)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up("n", "d", factor=100)).collect()]
    assert got == [33.33, 66.67, 3.13, 96.88, 0.0, None, None, 12.5]
    # 2.675 has no exact binary form; integer arithmetic still rounds it up.
    assert spark.range(1).select(ratio_half_up(F.lit(2675), F.lit(1000))).first()[0] == 2.68


def test_unordered_pair_ignores_order_and_nulls_the_key(spark):
    rows = [("b", "a"), ("a", "b"), ("a", None), ("x", "x")]
    lo, hi = unordered_pair("t1", "t2")
    got = [tuple(r) for r in spark.createDataFrame(rows, "t1 string, t2 string").select(lo, hi).collect()]
    assert got == [("a", "b"), ("a", "b"), (None, None), ("x", "x")]


def test_ratio_half_up_agrees_with_decimal_rounding(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**9)), min_size=1, max_size=40),
           st.sampled_from([1, 6, 100]))
    def check(pairs, factor):
        df = spark.createDataFrame(pairs, "n long, d long")
        got = [r[0] for r in df.select(ratio_half_up("n", "d", factor=factor)).collect()]
        want = [float((Decimal(factor * n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
                for n, d in pairs]
        assert got == want

    check()
