"""Hand-made rows for the star load, the cube operators and the market series."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dimstar.operators import cube, market, quality, series, star
from dimstar.operators.cleaning import current_headers
from dimstar.operators.numbering import dense_number
from dimstar.plans.jobs import read_current_orders, upsert_current_orders
from dimstar.plans.sales_cube import cumulative_labels, partition_label
from dimstar.sources.prices import RAW_PRICE_SCHEMA, rejected_lines, staged_prices, validate_lines

HEADER_SCHEMA = ("order_id bigint, revision smallint, order_date timestamp_ntz, "
                 "ship_date timestamp_ntz, customer_id bigint, salesperson_id bigint, "
                 "sub_total decimal(19,4)")
LINE_SCHEMA = ("line_id bigint, order_id bigint, product_id bigint, order_qty smallint, "
               "unit_price decimal(19,4), unit_price_discount decimal(19,4), "
               "line_total decimal(38,6)")


def _ts(y, m, d):
    return dt.datetime(y, m, d)


def _sales_inputs(spark):
    # made-up orders: 1 is fine, 2 has no salesperson, 3 is ordered on a day nobody ships,
    # 4 has two revisions; line 40 repeats and line 99 has no header
    headers = spark.createDataFrame([
        (1, 1, _ts(2022, 1, 5), _ts(2022, 1, 5), 10, 7, Decimal("100")),
        (2, 1, _ts(2022, 1, 5), _ts(2022, 1, 9), 10, None, Decimal("50")),
        (3, 1, _ts(2022, 2, 1), None, 11, 7, Decimal("20")),
        (4, 1, _ts(2021, 12, 1), None, 12, 7, Decimal("10")),
        (4, 2, _ts(2022, 1, 9), _ts(2022, 1, 5), 12, 7, Decimal("30")),
    ], HEADER_SCHEMA)
    line = (1, Decimal("2"), Decimal("0"), Decimal("4"))
    lines = spark.createDataFrame([
        (10, 1, 500, *line), (20, 2, 500, *line), (30, 3, 501, *line),
        (40, 4, 502, *line), (40, 4, 502, *line), (99, 77, 500, *line),
    ], LINE_SCHEMA)
    staff = spark.createDataFrame([(7, "A", "B", "Mr", 1), (8, "C", "D", "Ms", None)],
                                  "salesperson_id bigint, first_name string, last_name string, "
                                  "title string, territory_id int")
    territories = spark.createDataFrame([(1, "North", "US")],
                                        "territory_id int, name string, country_region_code string")
    return headers, lines, staff, territories


def test_current_headers_take_the_highest_revision(spark):
    headers, *_ = _sales_inputs(spark)
    cur = {r["order_id"]: r for r in current_headers(headers).collect()}
    assert len(cur) == 4 and cur[4]["revision"] == 2 and cur[4]["sub_total"] == Decimal("30")


def test_fact_keeps_and_drops_lines_with_reasons(spark):
    headers, lines, staff, territories = _sales_inputs(spark)
    classified = {r["line_id"]: r["drop_reason"]
                  for r in star.classify_lines(headers, lines, staff, territories).collect()}
    assert classified == {10: None, 20: "salesperson", 30: "order_date", 40: None,
                          99: "no_header"}
    fact = {r["line_id"]: r for r in star.fact_sales(headers, lines, staff, territories).collect()}
    assert set(fact) == {10, 40}
    assert fact[40]["order_date_key"] == 20220109 and fact[40]["ship_date_key"] == 20220105
    dropped = star.dropped_lines(headers, lines, staff, territories).count()
    assert len(fact) + dropped == lines.select("line_id").distinct().count()


def test_orphan_keys_let_null_pass(spark):
    fact = spark.createDataFrame([(1, None), (2, 999), (3, 5)], "line_id int, customer_id bigint")
    parents = {"customer_id": spark.createDataFrame([(5,)], "customer_id bigint")}
    got = [tuple(r) for r in quality.orphan_keys(fact, "line_id", parents).collect()]
    assert got == [(2, "customer_id", 999)]


def test_key_violations_find_null_and_repeated_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    got = {(r["k"], r["problem"]) for r in quality.key_violations(df, "k").collect()}
    assert got == {(1, "repeated_key"), (None, "null_key")}


def test_customer_with_two_store_cities_breaks_the_key(spark):
    accounts = spark.createDataFrame(
        [(1, 100, "Ann", "Lee", None, 500, 1), (2, 101, "Bo", "Kim", None, 501, 1),
         (3, None, None, None, None, 500, 1)],
        "customer_id bigint, person_id bigint, first_name string, last_name string, "
        "title string, store_id bigint, territory_id int")
    addresses = spark.createDataFrame([(500, "Oslo"), (500, "Bergen"), (501, "Rome"),
                                       (501, "Rome")], "entity_id bigint, city string")
    territories = spark.createDataFrame([(1, "North")], "territory_id int, name string")
    dim = star.dim_customer(accounts, addresses, territories)
    assert dim.count() == 3
    got = [tuple(r) for r in quality.repeated_keys(dim, "customer_id").collect()]
    assert got == [(1, 2)]


def test_incremental_calendar_adds_nothing_twice(spark):
    existing = spark.createDataFrame([(20220103,)], "date_key int")
    candidates = spark.createDataFrame([(20220103,), (20220105,)], "date_key int")
    new = star.new_calendar_keys(candidates, existing)
    assert [r[0] for r in new.collect()] == [20220105]
    assert star.new_calendar_keys(candidates, existing.unionByName(new)).count() == 0


def test_merging_orders_is_idempotent_and_order_free(spark, scratch_dir):
    headers, *_ = _sales_inputs(spark)
    newer, older = headers.where("revision = 2"), headers.where("revision = 1")

    def merged(name, *deliveries):
        for delivery in deliveries:
            upsert_current_orders(spark, delivery, f"{scratch_dir}/{name}")
        return sorted(tuple(r) for r in read_current_orders(spark, f"{scratch_dir}/{name}")
                      .select(*headers.columns).collect())

    once = merged("once", headers)
    assert once == merged("again", headers, headers)
    assert once == merged("backwards", newer, older)
    assert len(once) == 4


def test_rollup_levels_add_up(spark):
    rows = [(2021, 1, Decimal("1.5")), (2021, 2, Decimal("2.5")), (2022, 1, Decimal("4"))]
    df = spark.createDataFrame(rows, "y int, m int, v decimal(38,6)")
    out = cube.rollup_levels(df, ["y", "m"], [cube.Measure("t", "v", "decimal(38,6)")])
    got = {(r["level"], r["y"], r["m"]): r["t"] for r in out.collect()}
    assert got[(0, None, None)] == Decimal("8")
    assert got[(1, 2021, None)] == Decimal("4") and got[(2, 2022, 1)] == Decimal("4")
    assert sum(v for (lvl, *_), v in got.items() if lvl == 2) == got[(0, None, None)]


def test_calculated_measure_is_a_product_of_sums(spark):
    df = spark.createDataFrame([(1, 2, Decimal("10")), (1, 3, Decimal("20"))],
                               "cell int, qty smallint, price decimal(19,4)")
    cells = cube.aggregate(df, ["cell"], [cube.Measure("q", "qty", "bigint"),
                                          cube.Measure("p", "price", "decimal(29,4)")])
    assert cells.select(cube.calculated_product("q", "p")).first()[0] == 150.0


def test_kpi_status_around_the_goal(spark):
    df = spark.createDataFrame([(Decimal("49999"),), (Decimal("50000"),), (Decimal("50001"),)],
                               "v decimal(29,4)")
    assert [r[0] for r in df.select(cube.kpi_status("v", 50000)).collect()] == [-1, 0, 1]


def test_partitions_overlapping_and_disjoint(spark):
    bounds = (20110701, 20120101, 20130101, 20140101)
    df = spark.createDataFrame([(20110630,), (20110701,), (20131231,), (20140101,)],
                               "order_date_key int")
    copies = [len(r[0]) for r in df.select(cumulative_labels(bounds=bounds)).collect()]
    assert copies == [4, 3, 1, 0]
    labels = [r[0] for r in df.select(partition_label(bounds=bounds)).collect()]
    assert labels == ["before_20110701", "20110701_20120101", "20130101_20140101",
                      "from_20140101"]


def test_unknown_member_is_separate_from_totals(spark):
    df = spark.createDataFrame([(20220105, Decimal("1")), (None, Decimal("2"))],
                               "ship_date_key int, line_total decimal(38,6)")
    rows = df.withColumn("ship_year", cube.unknown_member(
        (F.col("ship_date_key") / 10000).cast("int").cast("string")))
    got = {r["ship_year"]: r["total_line"] for r in
           cube.aggregate(rows, ["ship_year"], cube.LINE_TOTAL).collect()}
    assert got == {"2022": Decimal("1"), "Unknown": Decimal("2")}


def _price_rows(closes):
    return [("XA", i + 2, f"2024-01-{i + 1:02d}", "1.0", "2.0", "0.5", f"{c:.6f}", "1.0", "100")
            for i, c in enumerate(closes)]


def test_daily_rsi_and_flags(spark):
    raw = spark.createDataFrame(_price_rows([10, 11, 11, 9]), RAW_PRICE_SCHEMA)
    gl = market.gain_loss(market.fact_prices(staged_prices(raw)))
    dim = market.dim_rsi(market.rsi_daily(gl)).orderBy("rsi_key").collect()
    assert [r["rsi_value"] for r in dim] == [100.0, 100.0, 100.0, 0.0]
    assert [r["rsi_key"] for r in dim] == [1, 2, 3, 4]
    assert sum(r["is_overbought"] for r in dim) == 3 and sum(r["is_oversold"] for r in dim) == 1


def test_rsi_flags_are_strict(spark):
    df = spark.createDataFrame([("XA", 20240101, 70.0), ("XA", 20240102, 30.0)],
                               "symbol string, date_key int, rsi_value double")
    rows = market.dim_rsi(df).collect()
    assert not any(r["is_overbought"] or r["is_oversold"] for r in rows)


def test_rolling_and_wilder_rsi_against_a_plain_loop(spark):
    rnd = random.Random(7)
    closes = [100 + rnd.uniform(-5, 5) for _ in range(40)]
    raw = spark.createDataFrame(_price_rows(closes[:28]), RAW_PRICE_SCHEMA)
    gl = market.gain_loss(market.fact_prices(staged_prices(raw)))
    rolling = [r["rsi_value"] for r in market.rsi_rolling(gl).orderBy("line_no").collect()]
    wilder = [r["rsi_value"] for r in market.rsi_wilder(gl).orderBy("line_no").collect()]
    c = [float(f"{x:.6f}") for x in closes[:28]]
    gains = [0.0] + [max(b - a, 0.0) for a, b in zip(c, c[1:])]
    losses = [0.0] + [max(a - b, 0.0) for a, b in zip(c, c[1:])]
    for i in range(28):
        if i < 14:
            assert rolling[i] is None and wilder[i] is None
            continue
        g, lo = sum(gains[i - 13:i + 1]) / 14, sum(losses[i - 13:i + 1]) / 14
        assert abs(rolling[i] - (100 - 100 / (1 + g / lo))) < 1e-9
    g, lo = sum(gains[1:15]) / 14, sum(losses[1:15]) / 14
    for i in range(14, 28):
        if i > 14:
            g, lo = (13 * g + gains[i]) / 14, (13 * lo + losses[i]) / 14
        assert abs(wilder[i] - (100 - 100 / (1 + g / lo))) < 1e-9


def test_price_lines_rejected_with_reasons(spark):
    # made-up price lines: 'null' prices, a 51-character close, US date, header, big volume
    rows = [("XA", 2, "2024-01-02", "1.5", "2.0", "1.0", "1.75", "1.7", "3000000000"),
            ("XA", 3, "2024-01-03", "null", "null", "null", "null", "null", "null"),
            ("XA", 4, "2024-01-04", "1.5", "2.0", "1.0", "1." + "0" * 49, "1.7", "5"),
            ("XA", 5, "01/05/2024", "1.5", "2.0", "1.0", "1.75", "1.7", "5"),
            ("XA", 6, "Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"),
            ("XA", 7, "2024-01-08", "1.5", "2.0", "1.0", "1.75", "1.7", ""),
            ("XA", 8, "2024-02-30", "1.5", "2.0", "1.0", "1.75", "1.7", "5")]
    raw = spark.createDataFrame(rows, RAW_PRICE_SCHEMA)
    validated = validate_lines(raw)
    bad = {r["line_no"]: r["reason"] for r in rejected_lines(validated).collect()}
    assert bad == {3: "conversion", 4: "truncation", 5: "conversion", 6: "conversion",
                   7: "conversion", 8: "conversion"}
    good = staged_prices(raw).collect()
    assert [r["line_no"] for r in good] == [2] and good[0]["volume"] == 3000000000


def test_volume_sums_past_32_bits(spark):
    raw = spark.createDataFrame(
        [("XA", 2, "2024-01-02", "1", "1", "1", "1", "1", "2000000000"),
         ("XA", 3, "2024-01-03", "1", "1", "1", "1", "1", "2000000000")], RAW_PRICE_SCHEMA)
    total = market.fact_prices(staged_prices(raw)).agg(F.sum("volume")).first()[0]
    assert total == 4000000000


def test_dense_number_matches_a_global_row_number(spark):
    rnd = random.Random(3)
    rows = list({(rnd.randint(1, 30), f"s{rnd.randint(1, 50)}") for _ in range(400)})
    df = spark.createDataFrame(rows, "bucket int, sym string").repartition(5)
    ours = {(r["bucket"], r["sym"]): r["n"] for r in
            dense_number(df, "bucket", ["sym"], "n").collect()}
    brute = {(r["bucket"], r["sym"]): r["n"] for r in
             df.withColumn("n", F.row_number().over(Window.orderBy("bucket", "sym"))).collect()}
    assert ours == brute


def test_star_query_joins_roles_and_labels_unknown_members(spark):
    fact = spark.createDataFrame(
        [(1, 20220105, 20220107, 7, Decimal("2")), (2, 20220105, None, 8, Decimal("3")),
         (3, 20230101, 20230101, 9, Decimal("4"))],
        "line_id bigint, order_date_key int, ship_date_key int, salesperson_id bigint, "
        "line_total decimal(38,6)")
    calendar = star.calendar_from_fact(fact)
    people = spark.createDataFrame([(7, "US"), (8, "DE")], "salesperson_id bigint, cc string")
    q = cube.StarQuery(fact, {
        "order_date": cube.Dimension(calendar, "date_key", "order_date_key"),
        "ship_date": cube.Dimension(calendar, "date_key", "ship_date_key"),
        "salesperson": cube.Dimension(people, "salesperson_id", "salesperson_id"),
    })
    roles = {(r["order_date_year"], r["ship_date_year"]): r["fact_count"]
             for r in q.aggregate(["order_date.year", "ship_date.year"], cube.LINE_TOTAL).collect()}
    assert roles == {(2022, 2022): 1, (2022, None): 1, (2023, 2023): 1}
    unknown = {r["salesperson_cc"]: r["total_line"] for r in
               q.aggregate(["salesperson.cc"], cube.LINE_TOTAL, unknown="Unknown").collect()}
    assert unknown == {"US": Decimal("2"), "DE": Decimal("3"), "Unknown": Decimal("4")}
    sliced = q.aggregate(["salesperson.cc"], cube.LINE_TOTAL, where=F.col("line_total") > 2)
    assert sorted(r["fact_count"] for r in sliced.collect()) == [1, 1]
    other_dimension = q.aggregate(["order_date.year"], cube.LINE_TOTAL,
                                  members={"salesperson.cc": ["US", "DE"]})
    assert sum(r["fact_count"] for r in other_dimension.collect()) == 2


def test_star_query_reads_date_roles_from_keys_and_refuses_ambiguous_members(spark):
    # made-up facts; customer 1 has two cities but one territory
    fact = spark.createDataFrame([(1, 20220105, None, Decimal("2")), (2, 20230105, 20230109, Decimal("3"))],
                                 "customer_id bigint, order_date_key int, ship_date_key int, "
                                 "line_total decimal(38,6)")
    customers = spark.createDataFrame([(1, "X", "North"), (1, "Y", "North"), (2, "X", "South")],
                                      "customer_id bigint, city string, territory string")
    q = cube.StarQuery(fact, {"order_date": cube.DateRole("order_date_key"),
                              "ship_date": cube.DateRole("ship_date_key"),
                              "customer": cube.Dimension(customers, "customer_id", "customer_id")})
    years = q.aggregate(["order_date.year", "ship_date.year"], cube.LINE_TOTAL).collect()
    assert {(r[0], r[1]) for r in years} == {(2022, None), (2023, 2023)}
    by_territory = q.aggregate(["customer.territory"], cube.LINE_TOTAL).collect()
    assert {r[0]: r["fact_count"] for r in by_territory} == {"North": 1, "South": 1}
    with pytest.raises(Exception, match="differing rows for key 1"):
        q.aggregate(["customer.city"], cube.LINE_TOTAL).collect()


def test_stored_summary_answers_like_the_fact(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([20220101, 20220102, 20230305]), rnd.randint(1, 3),
             rnd.randint(1, 4), Decimal(rnd.randint(1, 999)) / 100) for i in range(300)]
    fact = spark.createDataFrame(rows, "line_id bigint, order_date_key int, salesperson_id "
                                       "bigint, product_id bigint, line_total decimal(38,6)")
    measures = [cube.Measure("sum_line_total", "line_total", "decimal(38,6)"),
                cube.count_measure()]
    summary = cube.aggregate(fact, ["order_date_key", "salesperson_id", "product_id"], measures)
    for by in (["salesperson_id"], ["order_date_key", "product_id"], []):
        a = sorted(tuple(r) for r in cube.resum(summary, by, measures).collect())
        b = sorted(tuple(r) for r in cube.aggregate(fact, by, measures).collect())
        assert a == b


def _wilder_loop(gains, losses, period=14):
    out = [None] * len(gains)
    g, lo = sum(gains[1:period + 1]) / period, sum(losses[1:period + 1]) / period
    for i in range(period, len(gains)):
        if i > period:
            g, lo = ((period - 1) * g + gains[i]) / period, ((period - 1) * lo + losses[i]) / period
        out[i] = 100.0 if lo == 0 else 100.0 - 100.0 / (1 + g / lo)
    return out


def _random_gain_loss(spark, n, seed):
    rnd = random.Random(seed)
    gains = [0.0] + [max(rnd.gauss(0, 1), 0.0) for _ in range(n - 1)]
    losses = [0.0] + [max(rnd.gauss(0, 1), 0.0) if g == 0 else 0.0 for g in gains[1:]]
    rows = [("XA", i + 2, 20000101 + i, gains[i], losses[i]) for i in range(n)]
    df = spark.createDataFrame(rows, "symbol string, line_no bigint, date_key int, "
                                     "gain double, loss double")
    return df, gains, losses


def test_wilder_blocks_carry_exactly_across_many_blocks(spark):
    df, gains, losses = _random_gain_loss(spark, 200, 11)
    got = [r["rsi_value"] for r in
           market.rsi_wilder(df, block=16, carry=20).orderBy("line_no").collect()]
    for a, b in zip(got, _wilder_loop(gains, losses)):
        assert (a is None and b is None) or abs(a - b) < 1e-9


def test_wilder_long_series_matches_the_recursion(spark):
    df, gains, losses = _random_gain_loss(spark, 3000, 12)
    got = [r["rsi_value"] for r in market.rsi_wilder(df).orderBy("line_no").collect()]
    for a, b in zip(got, _wilder_loop(gains, losses)):
        assert (a is None and b is None) or abs(a - b) < 1e-9


def test_series_positions_and_previous_rows_cross_bucket_edges(spark):
    # made-up series: months with one row, gaps, and a date sent twice
    keys = [20240105, 20240105, 20240220, 20240601, 20240602, 20250101]
    rows = [("XA", i + 2, k, float(i)) for i, k in enumerate(keys)] + [("XB", 2, 20240105, 9.0)]
    df = spark.createDataFrame(rows, "symbol string, line_no bigint, date_key int, v double")
    month = F.floor(F.col("date_key") / 100)
    pos = {(r["symbol"], r["line_no"]): r["pos"] for r in
           series.positions(df, "symbol", ["date_key", "line_no"], month).collect()}
    assert [pos[("XA", n)] for n in range(2, 8)] == [0, 1, 2, 3, 4, 5] and pos[("XB", 2)] == 0
    prev = {(r["symbol"], r["line_no"]): r["prev_v"] for r in
            series.previous_in_order(df, "symbol", ["date_key", "line_no"], month,
                                     ["v"]).collect()}
    assert [prev[("XA", n)] for n in range(2, 8)] == [None, 0.0, 1.0, 2.0, 3.0, 4.0]
    assert prev[("XB", 2)] is None
    positioned = series.positions(df, "symbol", ["date_key", "line_no"], month)
    sums = {r["line_no"]: (r["v_sum"], r["frame_rows"]) for r in
            series.trailing_sums(positioned, "symbol", "pos", ["v"], 3)
            .where("symbol = 'XA'").collect()}
    assert sums[4] == (0.0 + 1.0 + 2.0, 3) and sums[2] == (0.0, 1)


def test_subtotal_queries_keep_a_grand_total_on_empty_input(spark):
    empty = spark.createDataFrame([], "y int, m int, v decimal(38,6)")
    measures = [cube.Measure("t", "v", "decimal(38,6)"), cube.count_measure("n")]
    rolled = cube.rollup_levels(empty, ["y", "m"], measures).collect()
    assert [tuple(r) for r in rolled] == [(0, None, None, None, 0)]
    cubed = cube.cube_all(empty, ["y", "m"], measures).collect()
    assert [tuple(r) for r in cubed] == [(3, None, None, None, 0)]
    sets = cube.grouping_set_levels(empty, [[], ["y"]], measures).collect()
    assert [tuple(r) for r in sets] == [(0, None, None, 0)]
    full = spark.createDataFrame([(2024, 1, Decimal("2"))], "y int, m int, v decimal(38,6)")
    assert len(cube.rollup_levels(full, ["y", "m"], measures).collect()) == 3
