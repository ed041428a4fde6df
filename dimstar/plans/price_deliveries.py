"""Keeping staged prices and the market star up to date, delivery by delivery.

A delivery may bring lines that came before, lines of any date and bad lines.
Only its new lines are stored. The price fact and the calendar grow by them;
the RSI tables are renewed from the first year they touch, as later keys and
the next day's change depend on them. All tables of a delivery are published
at once, so a stopped or repeated load leaves no line out and none twice.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstar.functions.scalar import key_year
from dimstar.operators import market
from dimstar.plans.jobs import LINE_KEY, REJECTED_SCHEMA, STAGED_SCHEMA
from dimstar.plans.releases import Part, PartedTables
from dimstar.sources.prices import good_lines, rejected_lines, validate_lines

PRICES_SCHEMA = ("symbol string, line_no bigint, date_key int, opening_price double, closing_price double, "
                 "highest_recorded double, lowest_recorded double, adjusted_closing double, volume bigint")
DATES_SCHEMA = "date_key int, trade_date date, day int, month int, year int"
DIM_RSI_SCHEMA = ("rsi_key bigint, symbol string, date_key int, rsi_value double, is_overbought boolean, "
                  "is_oversold boolean")
SCHEMAS = {"staged_prices": STAGED_SCHEMA, "rejected_prices": REJECTED_SCHEMA, "dim_date": DATES_SCHEMA,
           "fact_prices": PRICES_SCHEMA, "dim_rsi": DIM_RSI_SCHEMA, "fact_rsi": "rsi_key bigint, date_key int"}


class Delivery(NamedTuple):
    """What one delivery brought and added."""
    delivery_no: int
    lines_received: int
    lines_staged: int
    lines_rejected: int
    lines_repeated: int
    dates_added: int
    staged_total: int


def _rows(parts: dict[str, Part]) -> int:
    return sum(part.row_count for part in parts.values())


def _years(parts: dict[str, Part], first: int, before: bool = False) -> dict[str, Part]:
    """The parts of the year ``first`` and later, or those before it; a part's name begins with its year."""
    return {name: part for name, part in parts.items() if (int(name[:4]) < first) == before}


def _renewed_rsi(tables: PartedTables, prices: dict[str, Part], first: int) -> dict[str, dict[str, Part | None]]:
    """The RSI tables from the year ``first`` on; of earlier prices only each instrument's last counts."""
    last = (tables.open(_years(prices, first, before=True).values(), PRICES_SCHEMA).groupBy("symbol")
            .agg(F.max(F.struct("date_key", "line_no", "closing_price")).alias("last")).select("symbol", "last.*"))
    rows = tables.open(_years(prices, first).values(), PRICES_SCHEMA).select(*last.columns).union(last)
    daily = market.rsi_daily(market.gain_loss(rows).where(F.col("date_key") >= first * 10_000))
    held = tables.parts.get("dim_rsi", {})
    earlier = _rows(_years(held, first, before=True))  # keys are dense in order of date
    year = key_year("date_key").cast("string")
    dim = market.dim_rsi(daily).withColumn("rsi_key", F.col("rsi_key") + earlier).withColumn("part", year)
    written = tables.write("dim_rsi", dim)
    fact = market.fact_rsi(tables.open(written.values(), DIM_RSI_SCHEMA)).withColumn("part", year)
    old = dict.fromkeys(_years(held, first))
    return {"dim_rsi": old | written, "fact_rsi": old | tables.write("fact_rsi", fact)}


def load_price_delivery(tables: PartedTables, raw: DataFrame, delivery_no: int) -> Delivery:
    """Add the new lines of a delivery to the staged prices, the quarantine and the market star.

    A line is told by its symbol and number, whatever delivery brings it. If
    another load publishes in the meantime, this one fails with nothing changed
    and can be repeated.
    """
    received = raw.count()
    known = [tables.read(name, SCHEMAS[name]).select(*LINE_KEY) for name in ("staged_prices", "rejected_prices")]
    lines = tables.keep("new_lines", validate_lines(
        raw.dropDuplicates(LINE_KEY).join(known[0].union(known[1]), LINE_KEY, "left_anti")))
    # parts are named by year and delivery, so a delivery adds parts and rewrites none
    year = F.concat_ws("_", F.year("trade_date"), F.lit(delivery_no))
    staged = tables.write("staged_prices", good_lines(lines).withColumn("part", year))
    rejected = tables.write("rejected_prices", rejected_lines(lines, keep_text=True)
                            .withColumn("part", F.lit(delivery_no)))
    changes: dict[str, dict[str, Part | None]] = {"staged_prices": staged, "rejected_prices": rejected}
    dates: dict[str, Part] = {}
    if staged:
        first = min(int(name[:4]) for name in staged)
        added = tables.open(staged.values(), STAGED_SCHEMA)
        stored = tables.open(_years(tables.parts.get("dim_date", {}), first).values(), DATES_SCHEMA)
        dates = tables.write("dim_date", market.dim_date(added).join(stored, "date_key", "left_anti")
                             .withColumn("part", year))
        prices = tables.write("fact_prices", market.fact_prices(added).withColumn("part", F.concat_ws(
            "_", key_year("date_key"), F.lit(delivery_no))))
        changes |= {"dim_date": dates, "fact_prices": prices}
        changes |= _renewed_rsi(tables, tables.parts.get("fact_prices", {}) | prices, first)
    if staged or rejected:
        tables.publish(changes)
    new = _rows(staged), _rows(rejected)
    return Delivery(delivery_no, received, *new, received - sum(new), _rows(dates),
                    _rows(tables.parts.get("staged_prices", {})))
