"""Writers and readers for exported tables: JSON records, CSV, and stored sightings files.

Exports are written by Spark in parallel (one file per task) with explicit formats, so they read
back to the same rows: dates at second precision in UTC, nulls written, lists as JSON arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, TimestampNTZType, TimestampType

from vulntrail.sources.json_records import read_json_texts
from vulntrail.sources.tables import SIGHTINGS_SCHEMA

# ISO-8601 at second precision with the offset (``Z`` in UTC), used for every exported instant.
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ssXXX"
# The same for dates without zone.
ISO_SECONDS_NTZ = "yyyy-MM-dd'T'HH:mm:ss"

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": ISO_SECONDS,
    "timestampNTZFormat": ISO_SECONDS_NTZ,
    "timeZone": "UTC",
}

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": ISO_SECONDS,
    "timestampNTZFormat": ISO_SECONDS_NTZ,
    "timeZone": "UTC",
    "multiLine": "true",
}


def write_json_records(
    df: DataFrame, path: str, mode: str = "errorifexists", folders_by: Sequence[str] = (), compression: str = "none"
) -> None:
    """JSON Lines with every key present (nulls as null) and dates as ``yyyy-MM-ddTHH:mm:ssZ``.

    ``folders_by`` names columns whose values become folders instead of keys. With ``compression="gzip"``, sightings
    in export order take a small part of the space, since those of one commit repeat its message.
    """
    df.write.mode(mode).partitionBy(*folders_by).options(**_JSON_OPTIONS).json(path, compression=compression)


def read_json_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON records written by ``write_json_records`` with a declared schema."""
    return spark.read.schema(schema).options(**_JSON_OPTIONS).json(path)


def _array_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, ArrayType)]


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", folders_by: Sequence[str] = (), compression: str = "none"
) -> None:
    """CSV with a header; list columns written as JSON arrays; quotes doubled; no trimming.

    ``folders_by`` names columns whose values become folders instead of fields; ``compression`` is as for JSON.
    """
    lists = _array_columns(df.schema)
    out = df.withColumns({c: F.to_json(c) for c in lists}) if lists else df
    out.write.mode(mode).partitionBy(*folders_by).options(**_CSV_OPTIONS).csv(path, compression=compression)


# Read marker for a quoted empty field (an empty string), so it stays apart from an unquoted
# empty field (a null); no exported text contains this character.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back to ``schema`` (JSON array text back to lists).

    The writer quotes empty strings and leaves nulls empty, and the reader keeps the two apart.
    """
    lists = {f.name: f.dataType for f in schema.fields if isinstance(f.dataType, ArrayType)}
    text_schema = StructType(
        [
            f if f.name not in lists else f.__class__(f.name, StringType(), f.nullable)
            for f in schema.fields
        ]
    )
    raw = spark.read.schema(text_schema).options(**_CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    strings = [f.name for f in text_schema.fields if isinstance(f.dataType, StringType)]
    raw = raw.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in strings})
    return raw.withColumns({c: F.from_json(c, t) for c, t in lists.items()}) if lists else raw


def _is_date_column(name: str) -> bool:
    return "date" in name.lower()


def coerce_dates(df: DataFrame) -> DataFrame:
    """Parse every column whose name contains ``date`` (any case) from ISO text to an instant.

    Empty or invalid text becomes null; columns that already hold instants are left alone.
    """
    changes = {
        f.name: F.col(f.name).try_cast("timestamp")
        for f in df.schema.fields
        if _is_date_column(f.name) and isinstance(f.dataType, StringType)
    }
    return df.withColumns(changes) if changes else df


def _as_text_dates(schema: StructType) -> StructType:
    """``schema`` with its date columns read as strings, to be coerced after loading."""
    fields = []
    for f in schema.fields:
        t: DataType = f.dataType
        if _is_date_column(f.name) and isinstance(t, (TimestampType, TimestampNTZType)):
            t = StringType()
        fields.append(f.__class__(f.name, t, f.nullable))
    return StructType(fields)


def scan_sightings(
    spark: SparkSession,
    folder: str,
    pattern: str = "vul_sightings_*.json",
    schema: StructType | str = SIGHTINGS_SCHEMA,
) -> DataFrame:
    """Load every stored sightings file in ``folder`` into one table, matched by column name.

    A file may hold one JSON array of records, on one line or many, or JSON Lines. Both are read record by record,
    so a file may be larger than a task's memory. Missing columns are null, dates are parsed from
    ISO text, and repeated records stay repeated.
    """
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    records = read_json_texts(spark, folder, pattern).select(F.from_json("record", _as_text_dates(declared)).alias("r"))
    return coerce_dates(records.select("r.*")).select(*declared.fieldNames())
