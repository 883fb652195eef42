"""Read module catalogue files: each one JSON object mapping a module key to its fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulntrail.sources.json_records import read_json_entries

# Fields kept from each catalogue entry; the key itself and other fields are dropped.
ENTRY_TYPE = (
    "struct<description:string,disclosure_date:string,fullname:string,mod_time:string,"
    "name:string,path:string,references:array<string>>"
)
OUTPUT_COLUMNS = ["name", "fullname", "description", "disclosure_date", "mod_time", "path", "references"]


def scan_module_metadata(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per catalogue entry with its seven fields (missing fields give null).

    A catalogue is a single JSON object. It is read entry by entry, so a file may be larger than a task's
    memory, and its entries may hold further objects. A key that occurs twice gives two rows.
    """
    catalogue = F.from_json("entry", f"map<string,{ENTRY_TYPE}>")
    entries = read_json_entries(spark, paths).select(F.explode(catalogue).alias("module_key", "entry"))
    return entries.select(*[F.col(f"entry.{c}").alias(c) for c in OUTPUT_COLUMNS])
