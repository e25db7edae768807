"""Event-table reader with an up-front schema check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopseg.schemas import EVENT_SCHEMA, REQUIRED_EVENT_COLUMNS

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC_TYPES = (T.NumericType,)
_TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.StringType)


def _accepts(column: str, dtype: T.DataType) -> bool:
    if column in ("user_id", "category_id"):
        return isinstance(dtype, _INTEGER_TYPES)
    if column == "event_time":
        return isinstance(dtype, _TIME_TYPES)
    if column in ("event_type", "category_code", "brand"):
        return isinstance(dtype, T.StringType)
    if column == "product_id":
        return isinstance(dtype, (T.StringType,) + _INTEGER_TYPES)
    if column == "price":
        return isinstance(dtype, _NUMERIC_TYPES)
    return False


def schema_report(schema: T.StructType) -> list[tuple[int, str, str | None, bool]]:
    """``(position, column, found type, ok)`` for every required event column.

    Names match case-insensitively; extra columns are ignored.
    """
    by_name = {f.name.lower(): f.dataType for f in schema.fields}
    out = []
    for pos, name in enumerate(REQUIRED_EVENT_COLUMNS, start=1):
        dtype = by_name.get(name)
        out.append((pos, name, dtype.simpleString() if dtype else None, dtype is not None and _accepts(name, dtype)))
    return out


def schema_check(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The schema report as a DataFrame (only the schema is inspected)."""
    return spark.createDataFrame(
        schema_report(df.schema),
        "position int, column_name string, found_type string, ok boolean",
    )


class EventSchemaError(ValueError):
    """A required event column is missing or has an unusable type."""


def require_event_schema(df: DataFrame) -> None:
    """Stop the job when any required column is missing or unusable."""
    bad = [(name, found) for _, name, found, ok in schema_report(df.schema) if not ok]
    if bad:
        detail = ", ".join(f"{n} ({f or 'missing'})" for n, f in bad)
        raise EventSchemaError(f"event table is not usable: {detail}")


def conform_events(df: DataFrame) -> DataFrame:
    """Project any accepted event table onto the declared event schema.

    Integer ids widen to bigint, a numeric product id becomes a string, any
    numeric price becomes a double, and a text event time is parsed leniently.
    Optional columns missing from the input come back as nulls.
    """
    require_event_schema(df)
    present = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in EVENT_SCHEMA.fields:
        src = present.get(field.name)
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(src.name)
        if field.name == "event_time" and isinstance(src.dataType, T.StringType):
            c = F.try_to_timestamp(c).cast(T.TimestampNTZType())
        elif field.name == "event_time" and isinstance(src.dataType, T.TimestampType):
            c = c.cast(T.TimestampNTZType())
        elif src.dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read an event table, failing fast when a required column is missing.

    A table that already has the declared types is read with the declared
    schema, so the scan needs no schema inference; other accepted layouts
    are converted by :func:`conform_events`.
    """
    raw = spark.read.parquet(path)
    require_event_schema(raw)
    declared = {f.name: f.dataType for f in EVENT_SCHEMA.fields}
    if all(declared.get(f.name) == f.dataType for f in raw.schema.fields) and set(declared) <= set(
        raw.columns
    ):
        return spark.read.schema(EVENT_SCHEMA).parquet(path)
    return conform_events(raw)
