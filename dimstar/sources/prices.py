"""Daily price files: raw line schema, validation and typed conversion.

A price file is comma-delimited with a header, no quoting and fields of at
most 50 characters. Lines are read with a declared all-string schema and
validated with built-in expressions only: a line is good when no field is too
wide and every field converts exactly as written. Bad lines are kept aside
with their reason instead of failing the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The seven text fields of a price line, in file order.
PRICE_FIELDS = ("trade_date", "open", "high", "low", "close", "adj_close", "volume")
#: Widest field the staging table accepts.
FIELD_WIDTH = 50

#: Raw price lines as delivered: symbol and line number of the file, then the fields.
RAW_PRICE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in PRICE_FIELDS])

#: Columns of a price file on disk, named as in its header.
FILE_COLUMNS = ("Date", "Open", "High", "Low", "Close", "Adj Close", "Volume")

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _decimal(c: str) -> Column:
    """The field as a double when it is a plain decimal number, else NULL."""
    return F.when(F.col(c).rlike(DECIMAL_PATTERN), F.col(c).try_cast("double"))


def _whole(c: str) -> Column:
    return F.when(F.col(c).rlike(WHOLE_PATTERN), F.col(c).try_cast("bigint"))


def _date(c: str) -> Column:
    return F.when(F.col(c).rlike(DATE_PATTERN), F.try_to_date(F.col(c), "yyyy-MM-dd"))


def validate_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with their typed values and ``reject_reason`` (NULL for a good line).

    ``truncation`` when any field is wider than 50 characters, else
    ``conversion`` when any field fails to convert (an empty field, the word
    ``null``, another date format or a repeated header line).
    """
    too_wide = F.lit(False)
    for f in PRICE_FIELDS:
        too_wide = too_wide | (F.length(F.col(f)) > FIELD_WIDTH)
    typed = raw.select(
        "symbol", "line_no", *[F.col(f) for f in PRICE_FIELDS],
        _date("trade_date").alias("trade_date_v"),
        _decimal("open").alias("open_price"), _decimal("high").alias("high_price"),
        _decimal("low").alias("low_price"), _decimal("close").alias("close_price"),
        _decimal("adj_close").alias("adj_close_v"), _whole("volume").alias("volume_v"),
        too_wide.alias("_too_wide"))
    converted = F.lit(True)
    for c in ("trade_date_v", "open_price", "high_price", "low_price", "close_price",
              "adj_close_v", "volume_v"):
        converted = converted & F.col(c).isNotNull()
    reason = (F.when(F.coalesce(F.col("_too_wide"), F.lit(False)), "truncation")
              .when(~converted, "conversion"))
    return typed.withColumn("reject_reason", reason)


def good_lines(validated: DataFrame) -> DataFrame:
    """The typed staging rows of the good lines."""
    return (validated.where(F.col("reject_reason").isNull())
            .select("symbol", "line_no", F.col("trade_date_v").alias("trade_date"),
                    "open_price", "high_price", "low_price", "close_price",
                    F.col("adj_close_v").alias("adj_close"), F.col("volume_v").alias("volume")))


def good_lines_or_fail(validated: DataFrame) -> DataFrame:
    """The typed good lines, failing the job on the first bad line instead of quarantining.

    The check sits in a filter, so it runs on every row inside the same scan
    and an aborted write commits nothing.
    """
    message = F.concat(F.lit("rejected price line: "), F.col("symbol"), F.lit(" line "),
                       F.col("line_no").cast("string"), F.lit(" ("), F.col("reject_reason"),
                       F.lit(")"))
    checked = validated.where(
        F.when(F.col("reject_reason").isNotNull(), F.raise_error(message)).isNull())
    return good_lines(checked)


def rejected_lines(validated: DataFrame, keep_text: bool = False) -> DataFrame:
    """The bad lines with their reason (and, with ``keep_text``, the raw fields)."""
    extra = list(PRICE_FIELDS) if keep_text else []
    return (validated.where(F.col("reject_reason").isNotNull())
            .select("symbol", "line_no", F.col("reject_reason").alias("reason"), *extra))


def staged_prices(raw: DataFrame) -> DataFrame:
    """Good price rows, typed: the input of every market query."""
    return good_lines(validate_lines(raw))


def read_price_csv(spark: SparkSession, path: str, symbol: str | None = None,
                   encoding: str = "windows-1252") -> DataFrame:
    """Read price files as raw lines: all-string schema, header skipped, no quoting.

    The instrument is ``symbol`` if given, else a ``symbol=`` folder above
    the file, else the file name without its extension. ``line_no`` is the
    line's position in its file (2 = first data line), taken from the order
    in which the reader returns the file's rows; this holds while a file is
    read as one split (below ``spark.sql.files.maxPartitionBytes``), which
    daily price files are. Blank lines are left out but counted. A missing
    field is the empty string, and surplus fields stay part of the last one,
    so validation rejects both.
    """
    standard = {"iso-8859-1", "us-ascii", "utf-16", "utf-16be", "utf-16le", "utf-32", "utf-8"}
    if encoding.lower() not in standard and \
            spark.conf.get("spark.sql.legacy.javaCharsets", "false").lower() != "true":
        raise ValueError(f"reading {encoding} needs spark.sql.legacy.javaCharsets=true")
    df = spark.read.text(path)
    line = F.decode(F.col("value").cast("binary"), encoding)
    source = F.input_file_name()
    if symbol:
        sym = F.lit(symbol)
    elif "symbol" in df.columns:
        sym = F.col("symbol")
    else:
        sym = F.regexp_extract(source, r"([^/]+?)(\.[^./]*)?$", 1)
    in_file = Window.partitionBy("_file").orderBy("_pos")
    fields = F.split("_line", ",", len(PRICE_FIELDS))
    return (df.select(source.alias("_file"), F.monotonically_increasing_id().alias("_pos"),
                      sym.alias("symbol"), line.alias("_line"))
            .withColumn("line_no", F.row_number().over(in_file).cast("bigint"))
            .where("line_no > 1 and trim(_line) <> ''")
            .select("symbol", "line_no",
                    *[F.coalesce(F.try_element_at(fields, F.lit(i)), F.lit("")).alias(f)
                      for i, f in enumerate(PRICE_FIELDS, 1)]))
