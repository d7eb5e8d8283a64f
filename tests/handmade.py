"""A small hand-made pair of branches with known answers.

All names, uids and amounts are made up for the tests.  West (branch 1) and
east (branch 2) share one customer uid ("Boris"); local ids collide across
branches on purpose; west sale 2 has the same product twice; west sale 3 has
no lines; the sales straddle the 2024/2025 ISO year boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.model import EXTRACT_SCHEMAS

EARLY = "2024-12-01 00:00:00"

REGISTRY = [(1, "filial_west", "filial_west", None, None),
            (2, "filial_east", "filial_east", None, None),
            (5, "filial_online", "filial_online", None, None)]
CUSTOMERS = [(1, 1, "Anna", "cu-w1", EARLY), (2, 1, "Boris", "cu-shared", EARLY),
             (1, 2, "Clara", "cu-e1", EARLY), (2, 2, "Boris B.", "cu-shared", EARLY)]
CATEGORIES = [(1, 1, "Food", "ca-w1", EARLY), (2, 1, "Sport", "ca-w2", EARLY),
              (1, 2, "Food", "ca-e1", EARLY)]
PRODUCTS = [(1, 1, "A", "Milk", "100.00", "pr-w1", EARLY),
            (2, 1, "B", "Tent", "5000.00", "pr-w2", EARLY),
            (3, 1, "C", "Unsold", "10.00", "pr-w3", EARLY),
            (1, 2, "A", "Milk", "90.00", "pr-e1", EARLY)]
LINKS = [(1, 1, 1, 1, "pc-w1", EARLY), (2, 1, 2, 2, "pc-w2", EARLY), (3, 1, 2, 1, "pc-w3", EARLY),
         (1, 2, 1, 1, "pc-e1", EARLY)]
SALES = [(1, 1, 1, "2024-12-29 23:30:00", "0.00", "sa-w1", "2024-12-29 23:30:05"),
         (2, 1, 2, "2024-12-30 00:00:00", "0.00", "sa-w2", "2024-12-30 00:00:05"),
         (3, 1, 1, "2025-01-02 10:00:00", "0.00", "sa-w3", "2025-01-02 10:00:05"),
         (1, 2, 2, "2025-01-01 12:00:00", "0.00", "sa-e1", "2025-01-01 12:00:05")]
LINES = [(1, 1, 1, 1, 2, "95.50", None, "li-w1", "2024-12-29 23:30:06"),
         (2, 1, 1, 2, 1, "4500.00", None, "li-w2", "2024-12-29 23:30:06"),
         (3, 1, 2, 1, 3, "99.99", None, "li-w3", "2024-12-30 00:00:06"),
         (4, 1, 2, 1, 1, "0.00", None, "li-w4", "2024-12-30 00:00:06"),
         (1, 2, 1, 1, 5, "80.10", None, "li-e1", "2025-01-01 12:00:06")]

ROWS = {"branch_registry": REGISTRY, "branch_customer": CUSTOMERS, "branch_category": CATEGORIES,
        "branch_product": PRODUCTS, "branch_product_category": LINKS, "branch_sale": SALES,
        "branch_sale_item": LINES,
        "category_keyword": [(10, "Food", "milk"), (20, "Sport", "tent")]}


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    """Rows given as text, cast to the extract schema."""
    schema = EXTRACT_SCHEMAS[table]
    text = spark.createDataFrame(rows, ", ".join(f"{f.name} string" for f in schema.fields))
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def tables(spark: SparkSession, extra: dict[str, list[tuple]] | None = None) -> dict[str, DataFrame]:
    out = {}
    for t, rows in ROWS.items():
        rows = [tuple(None if v is None else str(v) for v in r) for r in rows + (extra or {}).get(t, [])]
        out[t] = frame(spark, t, rows)
    return out


def write(spark: SparkSession, data: dict[str, DataFrame], folder: str) -> str:
    """Write the tables as an extract folder (``<table>.parquet``)."""
    for t, df in data.items():
        df.coalesce(1).write.parquet(f"{folder}/{t}.parquet")
    return folder


def _typed(value, dtype):
    import datetime as dt
    import decimal

    from pyspark.sql import types as T
    if value is None:
        return None
    if isinstance(dtype, T.TimestampType):
        return dt.datetime.fromisoformat(str(value)).replace(tzinfo=dt.timezone.utc)
    if isinstance(dtype, T.DecimalType):
        return decimal.Decimal(str(value))
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(value)
    return str(value)


def write_files(folder: str, batch: int, rows: dict[str, list[tuple]]) -> None:
    """Write one arriving file ``<table>.<batch>.parquet`` per table."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from pyspark.sql import types as T
    arrow = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string()}
    for table, data in rows.items():
        fields = EXTRACT_SCHEMAS[table].fields
        types = [pa.timestamp("us", tz="UTC") if isinstance(f.dataType, T.TimestampType)
                 else pa.decimal128(18, 2) if isinstance(f.dataType, T.DecimalType)
                 else arrow[type(f.dataType)] for f in fields]
        cols = {f.name: pa.array([_typed(r[i], f.dataType) for r in data], type=types[i])
                for i, f in enumerate(fields)}
        pq.write_table(pa.table(cols), f"{folder}/{table}.{batch:04d}.parquet")
