"""Checked reads: required columns by name (case-insensitive) with accepted types.

A load fails naming the first missing or mistyped column; otherwise it returns exactly the
required columns in their declared order, every row kept. Key columns may be integers or
strings. Numeric amounts are read as double. The schema report accepts a little more than a load:
int keys and timestamps without a zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "key"
TEXT = "text"
TIME = "time"
NUMBER = "number"

# Required columns of every input table, in output order, with their kind.
REQUIRED_COLUMNS = {
    "msisdns": [("msisdn", KEY)],
    "towers": [("cell_tower_id", KEY)],
    "registers": [("register_id", KEY), ("cell_tower_id", KEY)],
    "pings": [("ping_id", TEXT), ("datetime", TIME), ("cell_tower_id", KEY), ("msisdn", KEY)],
    "cashless": [
        ("log_id", TEXT), ("datetime", TIME), ("register_id", KEY), ("msisdn", KEY), ("amount", NUMBER),
    ],
}


class SchemaError(ValueError):
    """A required column is missing or has a type that is not accepted."""


def accepted(kind: str, dtype: T.DataType, for_load: bool = True) -> bool:
    if kind == KEY:
        return isinstance(dtype, (T.LongType, T.StringType)) or not for_load and isinstance(dtype, T.IntegerType)
    if kind == TEXT:
        return isinstance(dtype, T.StringType)
    if kind == TIME:
        return isinstance(dtype, T.TimestampType) or not for_load and isinstance(dtype, T.TimestampNTZType)
    return isinstance(dtype, T.NumericType)


def find_column(df: DataFrame, name: str) -> T.StructField | None:
    for f in df.schema.fields:
        if f.name.lower() == name.lower():
            return f
    return None


def _cast(field: T.StructField, kind: str, name: str):
    c = F.col(f"`{field.name}`")
    if kind == NUMBER:
        c = c.cast("double")
    return c.alias(name)


def checked(df: DataFrame, table: str) -> DataFrame:
    """``df`` reduced to the required columns of ``table``; raises SchemaError otherwise."""
    cols = []
    for name, kind in REQUIRED_COLUMNS[table]:
        field = find_column(df, name)
        if field is None:
            raise SchemaError(f"{table}: required column {name!r} is missing")
        if not accepted(kind, field.dataType):
            raise SchemaError(
                f"{table}: column {name!r} has type {field.dataType.simpleString()}, not an accepted {kind} type"
            )
        cols.append(_cast(field, kind, name))
    return df.select(*cols)


def schema_report(tables: dict[str, DataFrame]) -> list[tuple]:
    """(table_name, column_name, found_type, ok) for every required column of every table.

    Reads only the schemas (file footers); no data is scanned.
    """
    rows = []
    for table, required in REQUIRED_COLUMNS.items():
        df = tables.get(table)
        for name, kind in required:
            field = find_column(df, name) if df is not None else None
            found = field.dataType.simpleString() if field is not None else None
            rows.append((table, name, found, field is not None and accepted(kind, field.dataType, for_load=False)))
    return rows


SCHEMA_REPORT_SCHEMA = "table_name string, column_name string, found_type string, ok boolean"
