"""Read text exports of ``git log --all --patch`` whose records have a five-field header.

Export command (one file per repository and run, stored as ``<project>/<run>.log``)::

    git log --all --patch --text --format='PEALENS|%H,%cn,%aI,%cI,"%s"'

A record starts with the marker at the start of a line. Files are split across tasks at the markers,
so records are never cut or merged, however large a file is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulntrail.operators.logs import parse_log_headers
from vulntrail.sources.gitlog import decoded_path, numbered_records

RECORD_MARKER = "PEALENS|"  # what the export writes before each record


def scan_log_exports(spark: SparkSession, paths: str | list[str], marker: str = RECORD_MARKER) -> DataFrame:
    """Every record of the exports, empty ones too: ``record_id, project_name, export_file, body``.

    ``record_id`` is the record's place in its file, from 1; ``export_file`` is the folder and name
    of the file, and the folder is the project. These are the columns that the operators on raw log
    records take.
    """
    value = F.when(F.col("value").startswith(marker), F.substr("value", F.lit(len(marker) + 1))).otherwise(F.col("value"))
    records = spark.read.option("lineSep", "\n" + marker).text(paths).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"), value.alias("body")
    )
    file = F.regexp_extract("file_path", "([^/]+/[^/]+)$", 1)
    named = numbered_records(records).withColumn("export_file", decoded_path(file))
    return named.select(F.col("ordinal").alias("record_id"), F.substring_index("export_file", "/", 1).alias("project_name"), "export_file", "body")


def parse_log_exports(records: DataFrame) -> DataFrame:
    """Typed records with a valid header; ``patch`` is what follows it, without line breaks at its ends."""
    after_header = F.when(F.contains("body", F.lit("\n")), F.substr("body", F.instr("body", "\n") + 1)).otherwise("")
    return parse_log_headers(records).filter("header_ok").select(
        "export_file",
        F.col("record_id").alias("ordinal"),
        "project_name",
        "commit_hash",
        "committer_name",
        "author_date",
        "committer_date",
        "subject",
        F.btrim(after_header, F.lit("\r\n")).alias("patch"),
    )
