"""Returns, sensitivities, coverage, reserves and workbook values, on small feeds made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from bullion.plans.coverage import bar_history_by_day_count
from bullion.plans.instruments import reserve_accumulation
from bullion.plans.returns import driver_sensitivities, yearly_total_returns
from bullion.schemas import BAR_HISTORY, PRICE_BARS
from bullion.sources.workbooks import workbook_values

NOW = dt.datetime(2026, 7, 1)


def day(text):
    return dt.date.fromisoformat(text)


def history(spark, rows):
    """Merged bars from (source, day, close) or (source, day, close, dividends)."""
    full = [(s, day(d), None, None, None, c, None, *(paid or [0.0]), NOW) for s, d, c, *paid in rows]
    return spark.createDataFrame(full, BAR_HISTORY)


def test_total_returns(spark):
    nan = float("nan")
    rows = [
        ("A", "2020-06-01", 100.0), ("A", "2020-12-30", 110.0), ("A", "2020-12-31", None, 1.0),
        ("A", "2021-01-04", 108.0, 1.0), ("A", "2021-01-04", 100.0, nan), ("A", "2021-03-01", 121.0, None),
        ("A", "2023-05-05", 242.0),
        ("B", "2021-02-01", 0.0), ("B", "2021-02-02", 5.0), ("B", "2022-02-02", 10.0),
        ("C", "2021-02-01", 7.0), ("D", "2021-02-01", nan),
        ("AUX=F", "2020-06-03", 50.0), ("AUX=F", "2020-12-30", 60.0), ("AUX=F", "2021-02-26", 90.0), ("AUX=F", "2022-02-03", 45.0),
    ]
    found = {(r.source_id, r.year): r[2:] for r in yearly_total_returns(history(spark, rows)).collect()}
    assert found.keys() == {("A", 2020), ("A", 2021), ("A", 2023), ("B", 2021), ("B", 2022), ("AUX=F", 2020), ("AUX=F", 2021), ("AUX=F", 2022)}
    wanted = {
        # Gold has no close yet on the first day of A.
        ("A", 2020): (day("2020-06-01"), day("2020-12-30"), 10.0, None),
        # The dividend paid on the day without a close counts for the next one.
        ("A", 2021): (day("2020-12-30"), day("2021-03-01"), 100 * (110 / 110 * 121 / 108 - 1), 50.0),
        # Gold's closes end before this year's last one.
        ("A", 2023): (day("2021-03-01"), day("2023-05-05"), 100.0, None),
        ("B", 2021): (day("2021-02-01"), day("2021-02-02"), None, 0.0),
        ("B", 2022): (day("2021-02-02"), day("2022-02-02"), 100.0, 50.0),
    }
    for key, (start, end, total, gold) in wanted.items():
        assert found[key][:2] == (start, end)
        assert found[key][2:] == (total and pytest.approx(total), None if gold is None else pytest.approx(gold))


def test_sensitivities_recover_made_up_coefficients(spark):
    random, months = np.random.default_rng(5), [f"{2020 + m // 12}-{m % 12 + 1:02d}-15" for m in range(40)]
    moves = random.normal(0, 0.02, (40, 4))
    betas = np.array([-1.5, 0.5, -0.1, -0.2])
    noise = random.normal(0, 0.001, 40)
    levels = {
        "USDX.IDX": 100 * np.cumprod(1 + moves[:, 0]), "^SPQ": 3000 * np.cumprod(1 + moves[:, 1]), "^TNY": 4 + np.cumsum(moves[:, 2]),
        "AUX=F": 1500 * np.cumprod(1 + 0.003 + moves @ betas + noise), "FLAT": np.full(40, 7.0), "TWIN": 20 * np.cumprod(1 + moves[:, 0]),
    }
    rows = [(s, d, float(v)) for s, values in levels.items() for d, v in zip(months, values)]
    rows += [("SHORT", d, float(i + 1)) for i, d in enumerate(months[:12])]
    rows = [row for row in rows if row[:2] != ("AUX=F", months[20])]  # a gap costs two moves
    rate = np.cumsum(moves[:, 3])
    rates = spark.createDataFrame([(day(d), float(v)) for d, v in zip(months, rate)], "observation_date date, real_rate_10y double")
    found = {r.source_id: r for r in driver_sensitivities(history(spark, rows), rates).collect()}
    assert found.keys() == {"AUX=F", "TWIN"}
    used = [m for m in range(1, 40) if m not in (20, 21)]
    inputs = np.column_stack([np.ones(len(used)), moves[used]])
    target = (0.003 + moves @ betas + noise)[used]
    fit = np.linalg.lstsq(inputs, target, rcond=None)[0]
    share = 1 - ((target - inputs @ fit) ** 2).sum() / ((target - target.mean()) ** 2).sum()
    assert found["AUX=F"].months == 37
    assert found["AUX=F"][2:] == pytest.approx((*fit[1:], share), rel=1e-6)
    assert found["TWIN"][2:] == pytest.approx((1, 0, 0, 0, 1), abs=1e-9)


def test_coefficients_that_are_not_unique_give_no_row(spark):
    months = [f"{2020 + m // 12}-{m % 12 + 1:02d}-15" for m in range(30)]
    walk = np.cumprod(1 + np.random.default_rng(1).normal(0, 0.02, (30, 3)), axis=0)
    # The dollar and equities move as one.
    levels = {"USDX.IDX": walk[:, 0], "^SPQ": 2 * walk[:, 0], "^TNY": walk[:, 1], "A": walk[:, 2]}
    rates = spark.createDataFrame([(day(d), float(i % 5)) for i, d in enumerate(months)], "observation_date date, real_rate_10y double")
    rows = [(s, d, float(v)) for s, values in levels.items() for d, v in zip(months, values)]
    assert driver_sensitivities(history(spark, rows), rates).count() == 0


def test_covered_days(spark):
    days = ["2026-01-29", "2026-01-30", "2026-02-02", "2026-02-03", "2026-02-04", "2026-04-01", "2026-04-02"]
    fetch = lambda hour: NOW + dt.timedelta(hours=hour)
    rows = [("ALL", d, fetch(0)) for d in days]
    rows += [("A", d, fetch(1)) for d in (days[0], days[2])]  # leaves out a day that it covers
    rows += [("A", days[2], fetch(2)), ("A", days[2], fetch(2)), ("A", days[2] + " 00:00:00+09:00", fetch(3)), ("A", days[6], fetch(4))]
    feed = spark.createDataFrame([(s, d, None, None, None, None, None, None, t) for s, d, t in rows], PRICE_BARS)
    found = {(r.source_id, r.month.month): r[2:] for r in bar_history_by_day_count(feed).collect()}
    assert found == {
        ("ALL", 1): (2, 2, 2), ("ALL", 2): (3, 3, 3), ("ALL", 4): (2, 2, 2),
        ("A", 1): (2, 2, 1), ("A", 2): (3, 1, 1), ("A", 4): (2, 1, 1),
    }


def test_reserve_changes_respect_gaps(spark):
    rows = [
        ("M", "X", "monthly", "2019-11-01", 90.0), ("M", "X", "monthly", "2019-12-01", 100.0), ("M", "X", "monthly", "2020-03-01", 130.0),
        ("M", "X", "monthly", "2022-01-01", 80.0), ("Q", "X", "quarterly", "2020-10-01", 5.0), ("Y", "Z", "annual", "2020-01-01", 1.0),
    ]
    table = spark.createDataFrame([(*r[:3], day(r[3]), r[4]) for r in rows], "source_id string, area string, frequency string, observation_date date, reserves_tonnes double")
    found = {(r.source_id, r.year): r[3:] for r in reserve_accumulation(table).collect()}
    assert found == {
        ("M", 2019): (day("2019-12-01"), 100.0, None, 0.0), ("M", 2020): (day("2020-03-01"), 130.0, 30.0, 30.0),
        ("M", 2022): (day("2022-01-01"), 80.0, None, -20.0), ("Q", 2020): (day("2020-10-01"), 5.0, None, 0.0), ("Y", 2020): (day("2020-01-01"), 1.0, None, 0.0),
    }


def test_workbook_values(spark):
    rows = [
        ("a", 1, ["Title", "9"]), ("a", 4, ["Period", "One", None, "One"]), ("a", 5, ["2024-05", "1.50", " -2e3\n", "nan", "7"]),
        ("a", 6, ["Q3'24", "n/a", None, " +.5 "]), ("a", 7, [None, "1 000", "-", ""]), ("a", 8, ["2024-13", "0x10", "1.", "1d"]), ("a", 9, ["Footnote"]),
        ("b", 5, ["Area", "3"]),
    ]
    table = spark.createDataFrame([(p, "s", n, c) for p, n, c in rows], "path string, sheet string, row_no int, cells array<string>")
    found = {(r.path, r.row_no, r.column_no): r[3:] for r in workbook_values(table).collect()}
    may, july = day("2024-05-01"), day("2024-07-01")
    assert found == {
        ("a", 5, 2): ("One", "2024-05", may, 1.5), ("a", 5, 3): (None, "2024-05", may, -2000.0), ("a", 5, 4): ("One", "2024-05", may, None),
        ("a", 5, 5): (None, "2024-05", may, 7.0), ("a", 6, 2): ("One", "Q3'24", july, None), ("a", 6, 4): ("One", "Q3'24", july, 0.5),
        ("a", 7, 2): ("One", None, None, None), ("a", 7, 3): (None, None, None, None), ("a", 7, 4): ("One", None, None, None),
        ("a", 8, 2): ("One", "2024-13", None, None), ("a", 8, 3): (None, "2024-13", None, 1.0), ("a", 8, 4): ("One", "2024-13", None, None),
        ("b", 5, 2): (None, "Area", None, 3.0),
    }
