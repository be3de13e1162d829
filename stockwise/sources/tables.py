"""Declared schemas of the planning inputs and their readers.

Every table is read with its schema stated, so keys have one type from the
scan on and the scan reads only the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Planning master: which site makes which product for which affiliate.
    "product_variants": _schema(("site", S), ("customer_id", S), ("product_id", S),
                                ("affiliate_type", I)),
    "customer_countries": _schema(("customer_id", S), ("country", S), ("region", S),
                                  ("affiliate_type", I), ("country_group", S)),
    "places": _schema(("country", S), ("latitude", D), ("longitude", D)),
    "line_capacity": _schema(("row_id", L), ("site", S), ("site_id", S), ("line_id", S),
                             ("process", S), ("period", I), ("capacity", L),
                             ("changeover", D), ("min_batch", L), ("line_speed", D)),
    "lead_times": _schema(("row_id", L), ("site", S), ("customer_id", S), ("lead_days", D)),
    "inventory": _schema(("customer_id", S), ("product_id", S), ("qty", L)),
    "safety_stock": _schema(("row_id", L), ("customer_id", S), ("product_id", S),
                            ("safety_stock", D)),
    "forecast": _schema(("customer_id", S), ("product_id", S), ("fiscal_year", I),
                        ("period", I), ("volume", L)),
    "open_orders": _schema(("site", S), ("customer_id", S), ("product_id", S),
                           ("fiscal_year", I), ("period", I), ("qty", L),
                           ("affiliate_type", I)),
    "prices": _schema(("row_id", L), ("customer_id", S), ("product_id", S), ("price", D)),
    "forecast_history": _schema(("country", S), ("customer_id", S), ("product_id", S),
                                ("version", I), ("fiscal_date", T.DateType()),
                                ("volume", D)),
    "shipments": _schema(("shipment_id", L), ("customer_id", S),
                         ("delivered_at", T.TimestampNTZType()), ("mode", S),
                         ("lead_days", D)),
    "solver_values": _schema(("scenario", S), ("iteration", I), ("name", S), ("value", D)),
}

PLANNING_TABLES = ("product_variants", "inventory", "safety_stock", "forecast",
                   "line_capacity", "lead_times", "open_orders", "prices")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, ``<root>/<name>.parquet``, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_inputs(spark: SparkSession, root: str,
                names: tuple[str, ...] | list[str] | None = None) -> dict[str, DataFrame]:
    """Several input tables by name (all known tables by default).

    The scans are lazy: nothing is read until a query uses a table, and then
    only the columns and row groups it needs.
    """
    return {n: read_table(spark, root, n) for n in (names or tuple(SCHEMAS))}


#: Stands for quoted empty text while a file is read, to tell it from a missing value.
_EMPTY = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, delimiter: str = ",") -> DataFrame:
    """CSV files with a header line, as a table of the declared columns and types.

    Columns are found by name, in whatever order the files have them; others
    are left out and a missing one is an error.  Files that differ in their
    headers are an error too: read them one delivery at a time.  Quotes within
    quoted text are doubled.  Text is kept exactly, line breaks and outer
    spaces included; a field without any characters is NULL, a quoted empty one
    is empty text.  A value that its type can't hold stops the query.

    Since quoted text may hold line breaks, a file is read by one task; large
    deliveries should come in several files.
    """
    rows = spark.read.options(
        header=True, enforceSchema=False, multiLine=True, mode="FAILFAST", sep=delimiter, quote='"', escape='"',
        emptyValue=_EMPTY, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    missing = [f.name for f in schema if f.name not in rows.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")

    def typed(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if field.dataType == S:
            return F.when(value == _EMPTY, "").otherwise(value).alias(field.name)
        return F.nullif(value, F.lit(_EMPTY)).cast(field.dataType).alias(field.name)

    return rows.select(*[typed(f) for f in schema])
