"""Loads that run at once keep all log rows; smoothing survives long flat stretches; line ends are no digits."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from dimstar.operators.market import rsi_wilder
from dimstar.plans.store import TableStore
from dimstar.sources import prices


def test_appends_at_once_keep_every_log_row(spark, scratch_dir):
    store = TableStore(spark, "log_appends", scratch_dir)
    store.append_log([("first", 0, "T", 1, "Success", "p")])
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda i: store.append_log([(f"run{i}", 0, "T", i, "Success", "p")]), range(12)))
    assert store.log().count() == 13


def test_wilder_rsi_after_a_long_flat_stretch(spark):
    # the first row of a series has no change; the averages start with the 14 rows after it
    gains = [float(i % 5) for i in range(100)] + [0.0] * 2500
    losses = [float(i % 3) for i in range(100)] + [0.0] * 2500
    rows = [("A", i + 2, 20200101 + i, g, x) for i, (g, x) in enumerate(zip(gains, losses))]
    gl = spark.createDataFrame(rows, "symbol string, line_no bigint, date_key int, gain double, loss double")
    got = {r["line_no"]: r["rsi_value"] for r in rsi_wilder(gl).collect()}
    g, x = sum(gains[1:15]) / 14, sum(losses[1:15]) / 14
    for i in range(15, len(rows)):
        g, x = (13 * g + gains[i]) / 14, (13 * x + losses[i]) / 14
        assert got[i + 2] == pytest.approx(100 - 100 / (1 + g / x), abs=1e-6)


def test_a_trailing_line_end_is_not_part_of_a_number(spark):
    text = spark.createDataFrame([("100",), ("100\r",), ("100\n",)], "x string")
    assert [r[0] for r in text.select(text.x.rlike(prices.WHOLE_PATTERN)).collect()] == [True, False, False]
