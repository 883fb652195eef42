"""Export jobs: sightings as JSON, the report as CSV, the legacy CSV layout, export positions.

Each writes with Spark into a fresh folder under the checkpoint root (or ``out_dir``) and returns
what was written, read back, so a caller sees exactly what a consumer of the files will see.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vulntrail.operators.commits import flatten_commits
from vulntrail.operators.ordering import number_in_order
from vulntrail.operators.report import REPORT_COLUMNS, first_sightings, report_rows, with_commit_texts
from vulntrail.plans.incremental import export_order
from vulntrail.plans.sightings import _first_report, _sightings
from vulntrail.session import new_run_dir
from vulntrail.sources.exports import read_csv, read_json_records, write_csv, write_json_records
from vulntrail.sources.folders import folders_in, put_in_place
from vulntrail.sources.tables import SIGHTINGS_COLUMNS, SIGHTINGS_SCHEMA, Tables


def order_sightings_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Position of every sightings row in the export order (author date, reference, ...)."""
    rows = _sightings(Tables(spark, root)).select("project_name", "hash", "reference", "fpath", "author_date")
    return number_in_order(rows, export_order()).drop("author_date")


def export_sightings_json_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the sightings as JSON records (all keys, ISO dates to the second) and read them back."""
    target = out_dir or new_run_dir(spark, "sightings_json")
    write_json_records(_sightings(Tables(spark, root)).orderBy(*export_order()), target, compression="gzip")
    return read_json_records(spark, target, SIGHTINGS_SCHEMA).select(*SIGHTINGS_COLUMNS)


def _write_report(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Compute the first-sighting report once, store it, and export both CSVs from the stored copy."""
    computed = _first_report(Tables(spark, root))
    computed.write.mode("errorifexists").parquet(f"{target}/report")
    report = spark.read.schema(computed.schema).parquet(f"{target}/report")
    ordered = report.orderBy(F.col("min_date").asc_nulls_last(), "reference", "project_name")
    write_csv(ordered, f"{target}/all", compression="gzip")
    write_csv(ordered.filter(F.col("reftype") == "CVE"), f"{target}/cve", compression="gzip")
    return report


def export_first_sightings_csv_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the first-sighting report (all rows, then CVE rows) as CSV and read the first back."""
    target = out_dir or new_run_dir(spark, "first_sightings_csv")
    report = _write_report(spark, root, target)
    schema: StructType = report.schema
    return read_csv(spark, f"{target}/all", schema)


def first_sighting_report_export_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The first-sighting report, exported as CSV (all rows by ``min_date``, then the CVE rows)."""
    return _write_report(spark, root, out_dir or new_run_dir(spark, "first_sighting_report"))


def publish_repository_exports_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish each repository's sightings as ``<base name>.json`` and ``<base name>.csv``; list what was written.

    Repositories with the same base name share its exports. Each is a folder of ``out_dir`` with gzip part files
    in export order, so a large repository isn't written by one task. All are written under ``runs`` first and then
    take their names. Earlier exports of these base names are kept under ``earlier``; others stay as they are.
    """
    t = Tables(spark, root)
    target, run = out_dir or new_run_dir(spark, "repository_exports"), uuid.uuid4().hex
    path = f"{target}/runs/{run}"
    names = t.repo_sources.filter("outfile_basename <> ''").groupBy("project_name").agg(F.min("outfile_basename").alias("outfile_basename"))
    _sightings(t).join(names, "project_name").write.parquet(f"{path}/rows")
    # A folder column that is never null lets the writer keep the order of the rows.
    name = F.coalesce("outfile_basename", F.lit("")).alias("outfile_basename")
    rows = spark.read.schema(f"{SIGHTINGS_SCHEMA}, outfile_basename string").parquet(f"{path}/rows")
    ordered = rows.select(*SIGHTINGS_COLUMNS, name).orderBy("outfile_basename", *export_order()).persist(StorageLevel.DISK_ONLY)
    write_json_records(ordered, f"{path}/json", folders_by=["outfile_basename"], compression="gzip")
    write_csv(ordered, f"{path}/csv", folders_by=["outfile_basename"], compression="gzip")
    ordered.unpersist()
    written = read_json_records(spark, f"{path}/json", f"{SIGHTINGS_SCHEMA}, outfile_basename string")
    listed = written.groupBy("outfile_basename").agg(
        F.array_sort(F.collect_set("project_name")).alias("projects"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("reference").alias("ids"),
    )
    listed.write.parquet(f"{path}/listed")
    for kind in ("json", "csv"):  # one folder for each configured base name
        for folder in folders_in(spark, f"{path}/{kind}"):
            export = f"{folder.partition('=')[2]}.{kind}"
            put_in_place(spark, f"{path}/{kind}/{folder}", f"{target}/{export}", f"{target}/earlier/{run}/{export}")
    return spark.read.schema(listed.schema).parquet(f"{path}/listed")


_CONTROL = r"[\x00-\x1f\x7f-\x9f]"


def _python_str(c: Column) -> Column:
    """A string as Python's ``repr`` writes it: quote choice, backslashes and control characters escaped."""
    escaped = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    for character, name in (("\n", "n"), ("\r", "r"), ("\t", "t")):
        escaped = F.replace(escaped, F.lit(character), F.lit("\\" + name))
    number = lambda x: F.concat(F.lit("\\x"), F.lower(F.lpad(F.hex(F.ascii(x)), 2, "0")))
    one_by_one = F.transform(F.split(escaped, ""), lambda x: F.when(x.rlike(_CONTROL), number(x)).otherwise(x))
    escaped = F.when(escaped.rlike(_CONTROL), F.array_join(one_by_one, "")).otherwise(escaped)
    double = c.contains("'") & ~c.contains('"')
    return F.when(double, F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )


def _python_list(c: Column) -> Column:
    """A list of strings as Python's ``repr`` writes it: ``['a', 'b']``."""
    return F.concat(F.lit("["), F.array_join(F.transform(c, _python_str), ", "), F.lit("]"))


# Column order of the sightings CSV that existing consumers read.
CONSUMER_COLUMNS = (
    "hash msg author_date author_timezone committer_date committer_timezone branches in_main_branch merge parents "
    "project_name project_path data_source author_name author_email committer_name committer_email reference fpath"
).split()


def _as_script_text(df: DataFrame) -> DataFrame:
    """Every column as text: lists and booleans as scripts write them, dates in UTC with an offset."""
    text = {}
    for name, kind in df.dtypes:
        c = F.col(name)
        if kind == "array<string>":
            text[name] = _python_list(c)
        elif kind == "boolean":
            text[name] = F.when(c, "True").when(~c, "False")
        elif kind == "timestamp":
            text[name] = F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz")), "yyyy-MM-dd HH:mm:ss'+00:00'")
        else:
            text[name] = c.cast("string")
    return df.withColumns(text)


def export_reference_csv_format_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The CSV files in the layout existing consumers read; returns the sightings file as text columns.

    ``sightings`` has the columns of ``CONSUMER_COLUMNS`` in export order. ``report`` and
    ``report_cve`` hold the first-sighting report by ``min_date``, behind an index column without a
    name: the row's rank by id and commit among all groups that the report chooses from.
    """
    t, target = Tables(spark, root), out_dir or new_run_dir(spark, "reference_csv")
    options = {"compression": "gzip", "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "emptyValue": ""}
    _sightings(t).write.parquet(f"{target}/rows")
    rows = spark.read.schema(SIGHTINGS_SCHEMA).parquet(f"{target}/rows")
    _as_script_text(rows.orderBy(*export_order()).select(*CONSUMER_COLUMNS)).write.options(**options).csv(f"{target}/sightings")
    groups = report_rows(rows).select("reference", "hash").distinct()
    ranks = number_in_order(groups, [F.col("reference"), F.col("hash")])
    first = first_sightings(rows).join(ranks, ["reference", "hash"])
    report = with_commit_texts(first, flatten_commits(t.commits, t.repo_sources))
    ordered = report.orderBy(F.col("min_date").asc_nulls_last(), "pos").select((F.col("pos") - 1).alias("__index"), *REPORT_COLUMNS)
    for name, part in (("report", ordered), ("report_cve", ordered.filter(F.col("reftype") == "CVE"))):
        _as_script_text(part).withColumnRenamed("__index", "").write.options(**options).csv(f"{target}/{name}")
    schema = ", ".join(f"{c} string" for c in CONSUMER_COLUMNS)
    return spark.read.schema(schema).option("header", "true").option("multiLine", "true").option("escape", '"').csv(f"{target}/sightings")
