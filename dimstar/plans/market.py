"""Market queries over the price-file extract: staging, volatility, the price star and RSI.

Each public function takes ``(spark, data_dir)`` and returns a lazy DataFrame
over the good (staged) price lines. The ``*_SQL`` constants state the same
results in plain SQL over the raw ``price_quotes`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.operators import cube, market
from dimstar.sources.prices import (DATE_PATTERN, DECIMAL_PATTERN, PRICE_FIELDS, WHOLE_PATTERN,
                                    rejected_lines, staged_prices, validate_lines)
from dimstar.sources.tables import Extract

#: Half-open period of the volatility report: November 2023.
PERIOD_START = "2023-11-01"
PERIOD_END = "2023-12-01"


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_prices(Extract(spark, data_dir).price_quotes)


def _gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.gain_loss(market.fact_prices(_staged(spark, data_dir)))


def staged_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed good price lines (what the load appends to staging)."""
    return _staged(spark, data_dir)


def price_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price lines the typed load rejects, with ``truncation`` or ``conversion``."""
    return rejected_lines(validate_lines(Extract(spark, data_dir).price_quotes))


def volatility_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """High minus low of each staged price row."""
    return market.daily_volatility(_staged(spark, data_dir))


def volatility_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily range per instrument over all its staged rows."""
    return market.average_volatility(_staged(spark, data_dir))


def volatility_period(spark: SparkSession, data_dir: str, start: str = PERIOD_START,
                      end: str = PERIOD_END) -> DataFrame:
    """Mean daily range per instrument within [start, end)."""
    return market.average_volatility(_staged(spark, data_dir), start, end)


def volatility_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily range per instrument and calendar month, pooling all years."""
    s = _staged(spark, data_dir).withColumn("month", F.month("trade_date"))
    return market.average_volatility(s, by=("symbol", "month"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market calendar of the distinct trading dates."""
    return market.dim_date(_staged(spark, data_dir))


def fact_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price fact keyed by integer date, repeated dates kept."""
    return market.fact_prices(_staged(spark, data_dir))


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily change in close split into gain and loss."""
    return _gain_loss(spark, data_dir)


def rsi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date RSI form (sums of one date divided by the period)."""
    return market.rsi_daily(_gain_loss(spark, data_dir))


def rsi_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI over a 14-row moving window."""
    return market.rsi_rolling(_gain_loss(spark, data_dir))


def rsi_wilder(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI with Wilder's recursive smoothing."""
    return market.rsi_wilder(_gain_loss(spark, data_dir))


def dim_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI dimension: dense key in date order and strict flags."""
    return market.dim_rsi(market.rsi_daily(_gain_loss(spark, data_dir)))


def fact_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factless RSI fact (rsi_key, date_key)."""
    return market.fact_rsi(dim_rsi(spark, data_dir))


def cube_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of the five prices and volume plus a row count per instrument, year and month.

    Every fact date exists in the calendar built from the same rows, so the
    calendar join reduces to reading year and month from the date key.
    """
    f = market.with_key_parts(fact_prices(spark, data_dir))
    return f.groupBy("symbol", "year", "month").agg(
        F.sum("opening_price").alias("sum_open"), F.sum("closing_price").alias("sum_close"),
        F.sum("highest_recorded").alias("sum_high"), F.sum("lowest_recorded").alias("sum_low"),
        F.sum("adjusted_closing").alias("sum_adj_close"),
        F.sum("volume").cast("bigint").alias("sum_volume"),
        F.count(F.lit(1)).alias("row_count"))


def _rsi_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI fact joined to its dimension and, through the dimension's date key, the calendar."""
    dim = dim_rsi(spark, data_dir)
    fact = market.fact_rsi(dim).select("rsi_key", F.col("date_key").alias("fact_date_key"))
    cal = market.dim_date(_staged(spark, data_dir)).select("date_key", "year", "month", "day")
    return (fact.join(dim.select("rsi_key", "date_key", "is_overbought", "is_oversold"), "rsi_key")
            .join(cal, "date_key"))


def cube_rsi_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI days counted by overbought flag, oversold flag and year."""
    return (_rsi_star(spark, data_dir).groupBy("is_overbought", "is_oversold", "year")
            .agg(F.count(F.lit(1)).alias("day_count")))


def cube_reference_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI fact rows per calendar month reached through the RSI dimension's date key."""
    return (_rsi_star(spark, data_dir).groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("fact_count"),
                 F.count_if("is_overbought").alias("overbought_days"),
                 F.count_if("is_oversold").alias("oversold_days")))


PRICE_MEASURES = [
    *[cube.Measure(f"sum_{name}", column, "double")
      for name, column in (("open", "opening_price"), ("close", "closing_price"), ("high", "highest_recorded"),
                           ("low", "lowest_recorded"), ("adj_close", "adjusted_closing"))],
    cube.Measure("sum_volume", "volume", "bigint"), cube.count_measure("row_count")]


def _date_attributes() -> dict[str, Column]:
    """The attributes of the market calendar, each of which can group on its own."""
    return {"date": F.col("date_key"), "day": F.col("day"), "month": F.col("month"), "year": F.col("year")}


def rsi_signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the daily RSI of an instrument enters or leaves the overbought or oversold band."""
    return market.band_changes(dim_rsi(spark, data_dir))


def rsi_signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean return over the 14 rows after each signal of the smoothed RSI."""
    return market.signal_returns(fact_prices(spark, data_dir))


def cube_rsi_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI days by each date attribute, then by the overbought flag, then by the oversold flag."""
    return cube.by_each_attribute(_rsi_star(spark, data_dir), _date_attributes(), [cube.count_measure("day_count")],
                                  levels=["is_overbought", "is_oversold"])


def cube_prices_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of the five prices and volume per instrument by date, day, month and year, each on its own."""
    prices = fact_prices(spark, data_dir).withColumn("day", F.col("date_key") % 100)
    return cube.by_each_attribute(market.with_key_parts(prices), _date_attributes(), PRICE_MEASURES,
                                  by=["symbol"]).drop("level")


def volatility_rsi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument and month: mean daily range and the flagged RSI days."""
    s = _staged(spark, data_dir)
    vol = market.average_volatility(
        s.withColumn("year", F.year("trade_date")).withColumn("month", F.month("trade_date")),
        by=("symbol", "year", "month"))
    flags = (market.with_key_parts(dim_rsi(spark, data_dir))
             .groupBy("symbol", "year", "month")
             .agg(F.count_if("is_overbought").alias("overbought_days"),
                  F.count_if("is_oversold").alias("oversold_days")))
    return (vol.join(flags, ["symbol", "year", "month"], "left")
            .select("symbol", "year", "month", "avg_volatility",
                    F.coalesce("overbought_days", F.lit(0)).cast("bigint").alias("overbought_days"),
                    F.coalesce("oversold_days", F.lit(0)).cast("bigint").alias("oversold_days")))


# --- SQL statements of the same results (DuckDB dialect, raw tables as views) ---

def _ok(c: str, pattern: str) -> str:
    return f"coalesce(regexp_matches({c}, '{pattern}'), false)"


_WIDE_SQL = " OR ".join(f"coalesce(length({f}) > 50, false)" for f in PRICE_FIELDS)
_CONVERTS_SQL = " AND ".join(
    [f"{_ok('trade_date', DATE_PATTERN)}",
     "try_strptime(trade_date, '%Y-%m-%d') IS NOT NULL"]
    + [_ok(f, DECIMAL_PATTERN) for f in ("open", "high", "low", "close", "adj_close")]
    + [_ok("volume", WHOLE_PATTERN), "try_cast(volume AS BIGINT) IS NOT NULL"])

VALIDATED_PRICES_SQL = f"""validated AS (
  SELECT *, CASE WHEN {_WIDE_SQL} THEN 'truncation'
                 WHEN NOT ({_CONVERTS_SQL}) THEN 'conversion' END AS reason
  FROM price_quotes)"""

STAGED_PRICES_SQL = f"""{VALIDATED_PRICES_SQL},
staged AS (
  SELECT symbol, line_no, CAST(trade_date AS DATE) AS trade_date,
         CAST(open AS DOUBLE) AS open_price, CAST(high AS DOUBLE) AS high_price,
         CAST(low AS DOUBLE) AS low_price, CAST(close AS DOUBLE) AS close_price,
         CAST(adj_close AS DOUBLE) AS adj_close, CAST(volume AS BIGINT) AS volume
  FROM validated WHERE reason IS NULL)"""

_KEY_SQL = "CAST(year(trade_date) * 10000 + month(trade_date) * 100 + day(trade_date) AS INTEGER)"

GAIN_LOSS_CTES_SQL = f"""{STAGED_PRICES_SQL},
prev AS (
  SELECT symbol, line_no, {_KEY_SQL} AS date_key, close_price,
         lag(close_price) OVER (PARTITION BY symbol ORDER BY {_KEY_SQL}, line_no) AS prev_close,
         row_number() OVER (PARTITION BY symbol ORDER BY {_KEY_SQL}, line_no) - 1 AS rn
  FROM staged),
gl AS (
  SELECT symbol, line_no, date_key, rn,
         CASE WHEN prev_close IS NULL THEN 0.0 ELSE greatest(close_price - prev_close, 0.0) END
           AS gain,
         CASE WHEN prev_close IS NULL THEN 0.0 ELSE greatest(prev_close - close_price, 0.0) END
           AS loss
  FROM prev)"""

RSI_DAILY_CTES_SQL = f"""{GAIN_LOSS_CTES_SQL},
daily AS (
  SELECT symbol, date_key,
         CASE WHEN g IS NULL AND l IS NULL THEN 50.0
              WHEN l IS NULL OR l = 0 THEN 100.0
              ELSE 100.0 - 100.0 / (1 + g / l) END AS rsi_value
  FROM (SELECT symbol, date_key, sum(gain) / 14 AS g, sum(loss) / 14 AS l
        FROM gl GROUP BY symbol, date_key) t),
dim_rsi AS (
  SELECT row_number() OVER (ORDER BY date_key, symbol) AS rsi_key, symbol, date_key, rsi_value,
         rsi_value > 70 AS is_overbought, rsi_value < 30 AS is_oversold
  FROM daily)"""

PRICE_LOAD_REJECTS_SQL = f"WITH {VALIDATED_PRICES_SQL} SELECT symbol, line_no, reason FROM validated " \
                         "WHERE reason IS NOT NULL"

STAGED_PRICE_LINES_SQL = f"WITH {STAGED_PRICES_SQL} SELECT * FROM staged"

VOLATILITY_DAILY_SQL = f"""WITH {STAGED_PRICES_SQL}
SELECT symbol, line_no, trade_date, high_price - low_price AS daily_volatility FROM staged"""

VOLATILITY_AVERAGE_SQL = f"""WITH {STAGED_PRICES_SQL}
SELECT symbol, avg(high_price - low_price) AS avg_volatility FROM staged GROUP BY symbol"""

VOLATILITY_PERIOD_SQL = f"""WITH {STAGED_PRICES_SQL}
SELECT symbol, avg(high_price - low_price) AS avg_volatility FROM staged
WHERE trade_date >= DATE '{PERIOD_START}' AND trade_date < DATE '{PERIOD_END}'
GROUP BY symbol"""

VOLATILITY_BY_MONTH_SQL = f"""WITH {STAGED_PRICES_SQL}
SELECT symbol, CAST(month(trade_date) AS INTEGER) AS month,
       avg(high_price - low_price) AS avg_volatility
FROM staged GROUP BY symbol, month(trade_date)"""

DIM_DATE_SQL = f"""WITH {STAGED_PRICES_SQL}
SELECT DISTINCT {_KEY_SQL} AS date_key, trade_date, CAST(day(trade_date) AS INTEGER) AS day,
       CAST(month(trade_date) AS INTEGER) AS month, CAST(year(trade_date) AS INTEGER) AS year
FROM staged"""

FACT_PRICES_SQL = f"""WITH {STAGED_PRICES_SQL}
SELECT symbol, line_no, {_KEY_SQL} AS date_key, open_price AS opening_price,
       close_price AS closing_price, high_price AS highest_recorded,
       low_price AS lowest_recorded, adj_close AS adjusted_closing, volume
FROM staged"""

GAIN_LOSS_SQL = f"WITH {GAIN_LOSS_CTES_SQL} SELECT symbol, line_no, date_key, gain, loss FROM gl"

RSI_DAILY_SQL = f"WITH {RSI_DAILY_CTES_SQL} SELECT symbol, date_key, rsi_value FROM daily"

RSI_ROLLING_SQL = f"""WITH {GAIN_LOSS_CTES_SQL}
SELECT symbol, line_no, date_key,
       CASE WHEN rn >= 14 THEN
         CASE WHEN l = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1 + g / l) END END AS rsi_value
FROM (SELECT *,
        avg(gain) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
          AS g,
        avg(loss) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
          AS l
      FROM gl) t"""

RSI_WILDER_SQL = f"""WITH RECURSIVE {GAIN_LOSS_CTES_SQL},
seed AS (
  SELECT symbol, 14 AS rn, avg(gain) AS g, avg(loss) AS l FROM gl
  WHERE rn BETWEEN 1 AND 14 GROUP BY symbol HAVING count(*) = 14),
smooth AS (
  SELECT symbol, rn, g, l FROM seed
  UNION ALL
  SELECT s.symbol, s.rn + 1, (13 * s.g + x.gain) / 14, (13 * s.l + x.loss) / 14
  FROM smooth s JOIN gl x ON x.symbol = s.symbol AND x.rn = s.rn + 1)
SELECT gl.symbol, gl.line_no, gl.date_key,
       CASE WHEN s.l = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1 + s.g / s.l) END AS rsi_value
FROM gl LEFT JOIN smooth s ON s.symbol = gl.symbol AND s.rn = gl.rn"""

DIM_RSI_SQL = f"WITH {RSI_DAILY_CTES_SQL} SELECT * FROM dim_rsi"

FACT_RSI_SQL = f"WITH {RSI_DAILY_CTES_SQL} SELECT rsi_key, date_key FROM dim_rsi"

CUBE_PRICES_SQL = f"""WITH {STAGED_PRICES_SQL}
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month,
       sum(open_price) AS sum_open, sum(close_price) AS sum_close, sum(high_price) AS sum_high,
       sum(low_price) AS sum_low, sum(adj_close) AS sum_adj_close,
       CAST(sum(volume) AS BIGINT) AS sum_volume, count(*) AS row_count
FROM staged GROUP BY symbol, year(trade_date), month(trade_date)"""

CUBE_RSI_SIGNALS_SQL = f"""WITH {RSI_DAILY_CTES_SQL}
SELECT d.is_overbought, d.is_oversold, CAST(d.date_key // 10000 AS INTEGER) AS year,
       count(*) AS day_count
FROM dim_rsi d GROUP BY ALL"""

CUBE_REFERENCE_DIMENSION_SQL = f"""WITH {RSI_DAILY_CTES_SQL}
SELECT CAST(d.date_key // 10000 AS INTEGER) AS year, CAST(d.date_key // 100 % 100 AS INTEGER) AS month,
       count(*) AS fact_count, count(*) FILTER (WHERE d.is_overbought) AS overbought_days,
       count(*) FILTER (WHERE d.is_oversold) AS oversold_days
FROM dim_rsi d GROUP BY ALL"""

VOLATILITY_RSI_MONTHLY_SQL = f"""WITH {RSI_DAILY_CTES_SQL},
vol AS (SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year,
               CAST(month(trade_date) AS INTEGER) AS month,
               avg(high_price - low_price) AS avg_volatility
        FROM staged GROUP BY ALL),
flags AS (SELECT symbol, CAST(date_key // 10000 AS INTEGER) AS year,
                 CAST(date_key // 100 % 100 AS INTEGER) AS month,
                 count(*) FILTER (WHERE is_overbought) AS overbought_days,
                 count(*) FILTER (WHERE is_oversold) AS oversold_days
          FROM dim_rsi GROUP BY ALL)
SELECT v.symbol, v.year, v.month, v.avg_volatility,
       coalesce(f.overbought_days, 0) AS overbought_days,
       coalesce(f.oversold_days, 0) AS oversold_days
FROM vol v LEFT JOIN flags f USING (symbol, year, month)"""

RSI_SIGNAL_CHANGES_SQL = f"""WITH {RSI_DAILY_CTES_SQL},
days AS (SELECT symbol, date_key, unnest(['overbought', 'oversold']) AS band,
                unnest([is_overbought, is_oversold]) AS inside FROM dim_rsi),
steps AS (SELECT *, lag(inside, 1, false) OVER (PARTITION BY symbol, band ORDER BY date_key) AS before FROM days)
SELECT symbol, date_key, band, CASE WHEN inside THEN 'enter' ELSE 'leave' END AS change
FROM steps WHERE inside <> before"""

RSI_SIGNAL_RETURNS_SQL = f"""WITH rsi AS ({RSI_WILDER_SQL}),
prices AS (
  SELECT symbol, line_no, closing_price,
         lead(closing_price, 14) OVER (PARTITION BY symbol ORDER BY date_key, line_no) AS later
  FROM ({FACT_PRICES_SQL}))
SELECT symbol,
       CASE WHEN rsi_value > 70 THEN 'overbought' WHEN rsi_value < 30 THEN 'oversold' ELSE 'neutral' END AS signal,
       count(*) AS signal_rows, avg(later / closing_price - 1) AS mean_return,
       avg(CASE WHEN later / closing_price - 1 > 0 THEN 1 ELSE 0 END) AS rise_share
FROM rsi JOIN prices USING (symbol, line_no)
WHERE rsi_value IS NOT NULL AND later IS NOT NULL AND closing_price <> 0
GROUP BY ALL"""

_ATTRIBUTES_SQL = ("unnest(['date', 'day', 'month', 'year']) AS attribute, "
                   "CAST(unnest([date_key, date_key % 100, date_key // 100 % 100, date_key // 10000]) AS INTEGER) AS member")

CUBE_RSI_DRILL_SQL = f"""WITH {RSI_DAILY_CTES_SQL},
days AS (SELECT is_overbought, is_oversold, {_ATTRIBUTES_SQL} FROM dim_rsi)
SELECT attribute, member, 0 AS level, NULL AS is_overbought, NULL AS is_oversold, count(*) AS day_count
FROM days GROUP BY ALL
UNION ALL SELECT attribute, member, 1, is_overbought, NULL, count(*) FROM days GROUP BY ALL
UNION ALL SELECT attribute, member, 2, is_overbought, is_oversold, count(*) FROM days GROUP BY ALL"""

CUBE_PRICES_BY_ATTRIBUTE_SQL = f"""WITH prices AS (SELECT *, {_ATTRIBUTES_SQL} FROM ({FACT_PRICES_SQL}))
SELECT symbol, attribute, member, sum(opening_price) AS sum_open, sum(closing_price) AS sum_close,
       sum(highest_recorded) AS sum_high, sum(lowest_recorded) AS sum_low, sum(adjusted_closing) AS sum_adj_close,
       CAST(sum(volume) AS BIGINT) AS sum_volume, count(*) AS row_count
FROM prices GROUP BY ALL"""
