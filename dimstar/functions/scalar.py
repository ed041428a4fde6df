"""Column expressions shared by the reports, the star loads and the cubes.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

#: English month names in calendar order, used for month pivots.
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")

#: Price bands as (label, lower bound, lower inclusive, upper bound, upper inclusive);
#: the first band that matches wins, anything else (NULL included) is the fallback.
PRICE_BANDS = (
    ("Inexpensive", None, False, 20, False),
    ("Regular", 20, True, 75, True),
    ("High", 75, False, 750, True),
)
PRICE_BAND_OTHERWISE = "Expensive"

#: Weight conversion factors to kilograms by unit code; other units give zero.
KG_PER_UNIT = {"LB": ("mul", "0.453592"), "G": ("div", "1000")}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First name, one space, last name; a NULL part counts as empty text."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "),
                    F.coalesce(_col(last), F.lit("")))


def date_to_key(d: ColumnOrName) -> Column:
    """Date or timestamp to an integer ``yyyymmdd`` key (NULL stays NULL)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_year(k: ColumnOrName) -> Column:
    return F.floor(_col(k) / 10000).cast("int")


def key_month(k: ColumnOrName) -> Column:
    return (F.floor(_col(k) / 100) % 100).cast("int")


def key_day(k: ColumnOrName) -> Column:
    return (_col(k) % 100).cast("int")


def key_to_date(k: ColumnOrName) -> Column:
    """Integer ``yyyymmdd`` key to a date; an impossible key is an error under ANSI mode."""
    return F.to_date(_col(k).cast("string"), "yyyyMMdd")


def month_name(d: ColumnOrName) -> Column:
    """Full English month name of a date, e.g. ``January``."""
    return F.date_format(_col(d), "MMMM")


def null_default(c: ColumnOrName, default) -> Column:
    return F.coalesce(_col(c), F.lit(default))


def price_band(price: ColumnOrName, bands: Sequence = PRICE_BANDS,
               otherwise: str = PRICE_BAND_OTHERWISE) -> Column:
    """Searched CASE over price bands: first matching band wins."""
    p = _col(price)
    expr = None
    for label, lo, lo_inc, hi, hi_inc in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & ((p >= lo) if lo_inc else (p > lo))
        if hi is not None:
            cond = cond & ((p <= hi) if hi_inc else (p < hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def weight_to_kg(weight: ColumnOrName, unit: ColumnOrName,
                 factors: dict = KG_PER_UNIT, scale: str = "decimal(10,2)") -> Column:
    """Weight in kilograms rounded half up; units match exactly, others give 0."""
    w, u = _col(weight), _col(unit)
    expr = None
    for code, (op, factor) in factors.items():
        value = w * F.lit(factor).cast("decimal(12,6)") if op == "mul" \
            else w / F.lit(factor).cast("decimal(12,0)")
        expr = F.when(u == code, value) if expr is None else expr.when(u == code, value)
    return expr.otherwise(F.lit(0)).cast(scale)


def currency_text(amount: ColumnOrName, symbol: str = "$") -> Column:
    """Currency text with thousands separators, rounded half up to cents."""
    return F.concat(F.lit(symbol), F.format_number(F.round(_col(amount), 2), 2))


def ratio_or(numerator: ColumnOrName, denominator: ColumnOrName, when_zero=None) -> Column:
    """Division guarded against a zero or NULL divisor."""
    d = _col(denominator)
    return F.when(d.isNull() | (d == 0), F.lit(when_zero)).otherwise(_col(numerator) / d)


def exact_mean(c: ColumnOrName) -> Column:
    """Mean as a double from the exact (decimal) sum, so no intermediate rounding.

    Spark's ``avg`` of a decimal rounds to a fixed scale first; dividing the
    exact sum once keeps the double as close to the true mean as possible.
    NULL when there is no value.
    """
    c = _col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c))
