"""Market time-series operators: volatility, the price star and relative strength.

Every series is one instrument (``symbol``), ordered by (date_key, line_no),
so a trading date sent twice gives two ordered rows. Series operations use
positions within the series (``operators.series``) rather than windows over
a whole instrument, so a long or dominant series is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimstar.functions.scalar import date_to_key, key_month, key_year
from dimstar.operators import series
from dimstar.operators.numbering import dense_number

#: Look-back of the relative strength index, in rows.
RSI_PERIOD = 14
#: Strict thresholds of the RSI flags.
RSI_OVERBOUGHT = 70
RSI_OVERSOLD = 30


def daily_volatility(staged: DataFrame) -> DataFrame:
    """High minus low of each staged row: a range, not a standard deviation."""
    return staged.select("symbol", "line_no", "trade_date",
                         (F.col("high_price") - F.col("low_price")).alias("daily_volatility"))


def average_volatility(staged: DataFrame, start=None, end=None,
                       by: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Mean daily range per group, optionally over the half-open range [start, end)."""
    rows = staged
    if start is not None:
        rows = rows.where(F.col("trade_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("trade_date") < F.lit(end).cast("date"))
    return rows.groupBy(*by).agg(
        F.avg(F.col("high_price") - F.col("low_price")).alias("avg_volatility"))


def dim_date(staged: DataFrame) -> DataFrame:
    """Calendar of the distinct trading dates over all instruments."""
    d = staged.select("trade_date").distinct()
    return d.select(date_to_key("trade_date").alias("date_key"), "trade_date",
                    F.dayofmonth("trade_date").alias("day"), F.month("trade_date").alias("month"),
                    F.year("trade_date").alias("year"))


def fact_prices(staged: DataFrame) -> DataFrame:
    """Staged prices re-keyed by integer date; repeated dates stay repeated."""
    return staged.select("symbol", "line_no", date_to_key("trade_date").alias("date_key"),
                         F.col("open_price").alias("opening_price"),
                         F.col("close_price").alias("closing_price"),
                         F.col("high_price").alias("highest_recorded"),
                         F.col("low_price").alias("lowest_recorded"),
                         F.col("adj_close").alias("adjusted_closing"),
                         F.col("volume").cast("bigint").alias("volume"))


SERIES_ORDER = ("date_key", "line_no")


def _month(date_key: str = "date_key"):
    return F.floor(F.col(date_key) / 100)


def with_positions(df: DataFrame) -> DataFrame:
    """Add ``pos``, the row's 0-based place in its instrument's series (kept if present).

    Rows are ranked within each month of the series (``date_key`` // 100).
    """
    if "pos" in df.columns:
        return df
    return series.positions(df, "symbol", SERIES_ORDER, _month())


def gain_loss(prices: DataFrame) -> DataFrame:
    """Change in close against the previous row, split into gain and loss (both >= 0).

    ``prices`` has symbol, line_no, date_key and closing_price. The previous
    row is the one before in (date_key, line_no) order, found within each
    month of the series and carried across month ends; the first row of a
    series has gain 0 and loss 0.
    """
    rows = series.previous_in_order(
        prices.select("symbol", "line_no", "date_key", "closing_price"), "symbol",
        SERIES_ORDER, _month(), ["closing_price"])
    change = F.col("closing_price") - F.col("prev_closing_price")
    first = F.col("prev_closing_price").isNull()
    return rows.select("symbol", "line_no", "date_key",
                       F.when(first, F.lit(0.0)).otherwise(F.greatest(change, F.lit(0.0)))
                       .alias("gain"),
                       F.when(first, F.lit(0.0)).otherwise(F.greatest(-change, F.lit(0.0)))
                       .alias("loss"))


def rsi_from(g: Column, loss: Column) -> Column:
    """100 when the average loss is 0, else 100 - 100 / (1 + gain / loss)."""
    return F.when(loss == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (1 + g / loss))


def rsi_daily(gl: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """The per-date form: sums of gain and loss of one date divided by ``period``.

    With one row per date this is 0 on a down day and 100 otherwise; the
    50 branch (both sums NULL) is kept for completeness.
    """
    per_day = gl.groupBy("symbol", "date_key").agg(
        (F.sum("gain") / period).alias("g"), (F.sum("loss") / period).alias("l"))
    rsi = (F.when(F.col("g").isNull() & F.col("l").isNull(), F.lit(50.0))
           .when(F.col("l").isNull() | (F.col("l") == 0), F.lit(100.0))
           .otherwise(F.lit(100.0) - F.lit(100.0) / (1 + F.col("g") / F.col("l"))))
    return per_day.select("symbol", "date_key", rsi.alias("rsi_value"))


def rsi_rolling(gl: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """RSI over a true moving window of ``period`` rows; NULL until ``period`` changes exist."""
    rows = series.trailing_sums(with_positions(gl), "symbol", "pos", ["gain", "loss"], period)
    g = F.col("gain_sum") / period
    loss = F.col("loss_sum") / period
    return rows.select("symbol", "line_no", "date_key",
                       F.when(F.col("pos") >= period, rsi_from(g, loss)).alias("rsi_value"))


#: Rows per block of the Wilder smoothing; weights inside a block stay below (p/(p-1))^B.
WILDER_BLOCK = 512
#: Earlier blocks carried into a block; older ones weigh less than (1 - 1/p)^(4B).
WILDER_CARRY = 3


def rsi_wilder(gl: DataFrame, period: int = RSI_PERIOD, block: int = WILDER_BLOCK,
               carry: int = WILDER_CARRY) -> DataFrame:
    """RSI with recursively smoothed averages (Wilder): G_i = ((p-1) G_(i-1) + gain_i) / p.

    Unrolled, G_i = (1/p) * sum over k <= i of r^(i - max(k, p)) * gain_k with
    r = (p-1)/p, for i >= p (the seed at row p is the mean of rows 1..p).
    The sum is split into blocks of ``block`` positions: a running sum inside
    the block with weights r^-(offset in block), plus the totals of earlier
    blocks, each worth r^block less per block back. Blocks more than
    ``carry`` back weigh below r^(block * (carry + 1)) of it (under 1e-60 with
    the defaults) and are left out where a later block moved; after flat blocks
    the last one that moved counts, as flat rows leave G/L alone. The common factor of G and L cancels in G/L,
    so no weight ever overflows. Running sums partition by (symbol, block),
    so no task holds more than one block of a series.
    """
    r = (period - 1) / period
    rows = with_positions(gl).select("symbol", "line_no", "date_key", "pos", "gain", "loss")
    eff = F.greatest(F.col("pos"), F.lit(period))
    rows = rows.select("*", F.floor(eff / block).alias("blk"),
                       F.pow(F.lit(r), -(eff % block)).alias("wt"))
    in_block = (Window.partitionBy("symbol", "blk").orderBy("pos")
                .rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.select("symbol", "line_no", "date_key", "pos", "blk",
                       F.sum(F.col("gain") * F.col("wt")).over(in_block).alias("cg"),
                       F.sum(F.col("loss") * F.col("wt")).over(in_block).alias("cl"))
    totals = _block_totals(rows)
    step = F.pow(F.lit(r ** block), F.col("_back"))
    carried = (totals.select("symbol", "ug", "ul", "blk",
                             F.explode(F.sequence(F.lit(1), F.lit(carry))).alias("_back"))
               .groupBy("symbol", (F.col("blk") + F.col("_back")).alias("blk"))
               .agg(F.sum(F.col("ug") * step).alias("vg"), F.sum(F.col("ul") * step).alias("vl")))
    zero = F.lit(0.0)
    earlier = Window.partitionBy("symbol").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    ended = F.struct((F.col("ug") + F.coalesce("vg", zero)).alias("g"),
                     (F.col("ul") + F.coalesce("vl", zero)).alias("l"))
    before = (totals.join(carried, ["symbol", "blk"], "left").withColumn("ended", ended)
              .select("symbol", "blk", "vg", "vl", F.last(F.when(
                  (F.col("ended.g") > 0) | (F.col("ended.l") > 0), F.col("ended")),
                  ignorenulls=True).over(earlier).alias("moved")))
    g = F.col("cg") + F.coalesce("vg", zero)
    loss = F.col("cl") + F.coalesce("vl", zero)
    flat = (g == 0) & (loss == 0)
    g, loss = (F.when(flat, F.coalesce(F.col(f"moved.{side}"), zero)).otherwise(now)
               for side, now in (("g", g), ("l", loss)))
    return (rows.join(before, ["symbol", "blk"], "left")
            .select("symbol", "line_no", "date_key",
                    F.when(F.col("pos") >= period, rsi_from(g, loss)).alias("rsi_value")))


def _block_totals(rows: DataFrame) -> DataFrame:
    """Weighted sums of whole blocks: the running sums at each block's last row."""
    last = rows.groupBy("symbol", "blk").agg(F.max(F.struct("pos", "cg", "cl")).alias("end"))
    return last.select("symbol", "blk", F.col("end.cg").alias("ug"), F.col("end.cl").alias("ul"))


def dim_rsi(daily: DataFrame, upper: float = RSI_OVERBOUGHT,
            lower: float = RSI_OVERSOLD) -> DataFrame:
    """Dense key in (date_key, symbol) order and strict overbought/oversold flags."""
    numbered = dense_number(daily, "date_key", ["symbol"], "rsi_key")
    return numbered.select("rsi_key", "symbol", "date_key", "rsi_value",
                           (F.col("rsi_value") > upper).alias("is_overbought"),
                           (F.col("rsi_value") < lower).alias("is_oversold"))


#: Bands of the index and the flag that marks each.
BANDS = {"overbought": "is_overbought", "oversold": "is_oversold"}


def band_changes(dim: DataFrame) -> DataFrame:
    """Days on which an instrument enters or leaves a band: (symbol, date_key, band, change).

    ``dim`` is the RSI dimension. A day is compared with the instrument's day
    before; before its first day an instrument is in no band.
    """
    flags = list(BANDS.values())
    days = series.previous_in_order(dim.select("symbol", "date_key", *flags), "symbol", ["date_key"], _month(), flags)
    states = F.array(*[F.struct(F.lit(band).alias("band"), F.coalesce(flag, F.lit(False)).alias("now"),
                                F.coalesce(f"prev_{flag}", F.lit(False)).alias("before"))
                       for band, flag in BANDS.items()])
    return (days.select("symbol", "date_key", F.inline(states)).where("now <> before")
            .select("symbol", "date_key", "band", F.when(F.col("now"), "enter").otherwise("leave").alias("change")))


def signal_returns(prices: DataFrame, period: int = RSI_PERIOD, upper: float = RSI_OVERBOUGHT,
                   lower: float = RSI_OVERSOLD) -> DataFrame:
    """What prices did after each signal of the smoothed index, per instrument.

    A row's return is the closing price ``period`` rows later against its own.
    Rows without an index, without a later price or with a price of 0 are left
    out. Columns: symbol, signal, signal_rows, mean_return and rise_share, the
    share of returns above 0.
    """
    rows = with_positions(prices.select("symbol", "line_no", "date_key", "closing_price"))
    returns = (series.ahead(rows, "symbol", "pos", ["closing_price"], period).where("closing_price <> 0")
               .withColumn("return", F.col("later_closing_price") / F.col("closing_price") - 1))
    index = rsi_wilder(gain_loss(prices), period).where("rsi_value is not null")
    signal = (F.when(F.col("rsi_value") > upper, "overbought").when(F.col("rsi_value") < lower, "oversold")
              .otherwise("neutral"))
    return (returns.join(index, ["symbol", "line_no", "date_key"]).groupBy("symbol", signal.alias("signal"))
            .agg(F.count(F.lit(1)).alias("signal_rows"), F.avg("return").alias("mean_return"),
                 F.avg((F.col("return") > 0).cast("int")).alias("rise_share")))


def fact_rsi(dim: DataFrame) -> DataFrame:
    """Factless fact linking each RSI row to its date."""
    return dim.select("rsi_key", "date_key")


def with_key_parts(df: DataFrame, key: str = "date_key") -> DataFrame:
    return df.withColumn("year", key_year(key)).withColumn("month", key_month(key))
