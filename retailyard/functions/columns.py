"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailyard.model import OPEN_VALID_TO

# Largest magnitude, exclusive, of NUMERIC(p, 2) for the precisions in use.
_DECIMAL_LIMITS = {12: "10000000000", 14: "1000000000000", 18: "10000000000000000"}


def col_or_expr(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fits_decimal(c: str | Column, precision: int) -> Column:
    """True when the value fits NUMERIC(precision, 2); null stays null.

    Compares magnitudes instead of casting, since a failed cast raises under
    ANSI mode.
    """
    # The narrowest type for the limit: a wider one would leave no room for the
    # cents in the common type, and the comparison would round them away.
    limit = F.lit(_DECIMAL_LIMITS[precision]).cast(f"decimal({precision - 1},0)")
    return F.abs(col_or_expr(c)) < limit


def line_amount(quantity: str | Column = "quantity",
                unit_price: str | Column = "unit_price") -> Column:
    """Exact ``quantity * unit_price`` (wide decimal, no rounding)."""
    return col_or_expr(quantity).cast("decimal(10,0)") * col_or_expr(unit_price)


def line_total(quantity: str | Column = "quantity",
               unit_price: str | Column = "unit_price") -> Column:
    """The generated line total, NUMERIC(14,2); an overflow raises under ANSI."""
    return line_amount(quantity, unit_price).cast("decimal(14,2)")


def ts(value: str | datetime) -> Column:
    """A UTC timestamp literal."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp")


def audit_columns(as_of: str | datetime, validity: bool = True) -> dict[str, Column]:
    """Load stamp, plus the open validity interval for versioned dimensions."""
    cols = {"load_date": ts(as_of)}
    if validity:
        cols.update({
            "valid_from": ts(as_of),
            "valid_to": ts(OPEN_VALID_TO),
            "is_current": F.lit(True),
        })
    return cols


def touch(written: Column, as_of: str | datetime,
          column: str = "modified_date") -> Column:
    """Change stamp after a write: the write time for written rows, whatever
    they carried; unchanged for rows not written."""
    return F.when(written, ts(as_of)).otherwise(F.col(column))


def date_key(c: str | Column) -> Column:
    """yyyymmdd of a timestamp's UTC calendar day as an integer."""
    return F.date_format(col_or_expr(c), "yyyyMMdd").cast("int")


def month_key(c: str | Column) -> Column:
    """yyyymm of a timestamp's UTC calendar day; the fact partition column."""
    return F.date_format(col_or_expr(c), "yyyyMM").cast("int")


def iso_week_key(c: str | Column) -> Column:
    """ISO year * 100 + ISO week of a date or timestamp (UTC)."""
    d = F.to_date(col_or_expr(c))
    return (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int")


def iso_weekday(c: str | Column) -> Column:
    """ISO day number, Monday 1 to Sunday 7."""
    return F.weekday(col_or_expr(c)) + 1


def padded_name(c: str | Column, pattern: str) -> Column:
    """English month or day name, blank-padded to 9 characters."""
    return F.rpad(F.date_format(col_or_expr(c), pattern), 9, " ")


def draw(seed: int | str, *cols: str | Column) -> Column:
    """Repeatable pseudo-random integer in [0, 2**52).

    The first 13 hex digits of ``md5('<seed>:<c1>:<c2>...')``.  It depends only
    on the seed and the row's values, never on partitioning or row order, and
    the same value can be computed in any SQL engine with md5.
    """
    key = F.concat_ws(":", F.lit(str(seed)), *[col_or_expr(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("long")


DRAW_RANGE = 2 ** 52


def uniform(seed: int | str, *cols: str | Column) -> Column:
    """Repeatable uniform value in [0, 1) from :func:`draw`."""
    return draw(seed, *cols).cast("double") / F.lit(float(DRAW_RANGE))


def uuid_text(c: Column) -> Column:
    """Lay 32 hex digits out as a UUID: 8-4-4-4-12, lower case."""
    h = F.lower(c)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


#: A uid in the usual form, 32 lower-case hex digits with hyphens.
UUID_PATTERN = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def short_uids(df: DataFrame, *columns: str) -> DataFrame:
    """Uids as 16 bytes in ``_short_<column>``, so that shuffles move less; text in another form stays as it is."""
    for c in columns:
        df = df.withColumn(f"_short_{c}", F.when(F.col(c).rlike(UUID_PATTERN), F.unhex(F.replace(c, F.lit("-")))))
        df = df.withColumn(c, F.when(F.col(f"_short_{c}").isNull(), F.col(c)))
    return df


def full_uids(df: DataFrame, *columns: str) -> DataFrame:
    """Undo :func:`short_uids`."""
    return df.withColumns({c: F.when(F.col(f"_short_{c}").isNotNull(), uuid_text(F.hex(f"_short_{c}"))).otherwise(F.col(c))
                           for c in columns}).drop(*[f"_short_{c}" for c in columns])
