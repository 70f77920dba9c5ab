"""Rolling correlation: edge cases and laws."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bullion.operators.rolling import rolling_moments, rolling_pearson


def frame(spark, xs, ys, key="k"):
    rows = [(key, dt.date(2000 + i // 12, i % 12 + 1, 1), float(x), float(y)) for i, (x, y) in enumerate(zip(xs, ys))]
    return spark.createDataFrame(rows, "k string, month date, x double, y double")


def corr_list(df):
    return [r.corr for r in rolling_pearson(df, "x", "y", "month", keys=["k"]).orderBy("k", "month").collect()]


def test_frame_counts_rows(spark):
    xs = list(range(1, 15))
    ys = [100] + list(range(2, 15))
    got = corr_list(frame(spark, xs, ys))
    assert got[0] is None
    assert got[11] == pytest.approx(-0.374487, abs=1e-6)
    assert got[12] == pytest.approx(1.0) and got[13] == pytest.approx(1.0)


def test_constant_side_is_null(spark):
    got = corr_list(frame(spark, [1, 2, 3, 4], [5, 5, 5, 5]))
    assert got == [None, None, None, None]


def test_short_frames_kept(spark):
    df = rolling_moments(frame(spark, [1, 2, 3], [2, 4, 7]), "x", "y", "month", keys=["k"])
    rows = df.orderBy("month").collect()
    assert [r.n for r in rows] == [1, 2, 3]
    assert rows[2].sum_xy == 1 * 2 + 2 * 4 + 3 * 7


def test_keys_never_mix(spark):
    a = frame(spark, [1, 2, 3, 4], [1, 3, 2, 5], "a")
    b = frame(spark, [9, 1, 7, 2], [1, 2, 3, 4], "b")
    together = corr_list(a.unionByName(b))
    assert together == corr_list(a) + corr_list(b)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.floats(-1e3, 1e3), st.floats(-1e3, 1e3)), min_size=2, max_size=20),
       st.floats(0.5, 20))
def test_symmetric_bounded_and_scale_free(spark, pairs, scale):
    xs, ys = [p[0] for p in pairs], [p[1] for p in pairs]
    base = corr_list(frame(spark, xs, ys))
    swapped = corr_list(frame(spark, ys, xs))
    scaled = corr_list(frame(spark, [x * scale for x in xs], ys))
    for a, b, c in zip(base, swapped, scaled):
        if a is None:
            continue
        assert -1.0 <= a <= 1.0
        assert b == pytest.approx(a, abs=1e-6)
        if c is not None:
            assert c == pytest.approx(a, abs=1e-6)
