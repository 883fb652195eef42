"""Jobs over the module catalogue: reference report, recency window, custom patterns, coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulntrail.operators import modules as mod
from vulntrail.operators.report import first_overall, first_sightings
from vulntrail.plans.sightings import _ID_RE2 as ID_RE2
from vulntrail.plans.sightings import _sightings
from vulntrail.plans.sightings import _report_sql as sightings_report_sql
from vulntrail.plans.sightings import canonical_sql
from vulntrail.session import new_run_dir
from vulntrail.sources.exports import write_json_records
from vulntrail.sources.tables import Tables

# Day the recency reports are computed for, unless a caller passes another.
DEFAULT_AS_OF = dt.date(2026, 12, 31)


def clean_modules_job(spark: SparkSession, root: str) -> DataFrame:
    """Module rows with collapsed descriptions, parsed dates and the source label."""
    cleaned = mod.clean_modules(Tables(spark, root).modules)
    return cleaned.select(
        "module_key", "name", "fullname", "path", "description", "disclosure_date", "mod_time", "source"
    )


def expand_references_job(spark: SparkSession, root: str) -> DataFrame:
    """Each raw reference plus the canonical ids inside it, per module."""
    return mod.expand_references(Tables(spark, root).modules).select(
        "module_key", "name", "fullname", "reference"
    )


def filter_id_prefix_job(spark: SparkSession, root: str, prefix: str = "cve-") -> DataFrame:
    """Expanded references starting with ``prefix``, ignoring case."""
    return mod.filter_id_prefix(expand_references_job(spark, root), prefix)


def extract_custom_job(spark: SparkSession, root: str) -> DataFrame:
    """Exploit-DB references (``EDB-n``) of each module, upper-cased, sorted and distinct."""
    return mod.extract_module_matches(Tables(spark, root).modules, mod.EXPLOIT_DB_PATTERN, F.upper, "edb")


def reference_crosswalk_job(spark: SparkSession, root: str) -> DataFrame:
    """CVE ids and the ids of other databases that modules list together."""
    return mod.reference_crosswalk(Tables(spark, root).modules)


def dedup_module_refs_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct module reference rows projected to the five export columns."""
    return mod.module_reference_report(Tables(spark, root).modules)


def recent_window_job(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, tz: str = "UTC", days: int = 10
) -> DataFrame:
    """Modules changed on or after local midnight ``days`` before ``as_of``."""
    recent = mod.recent_window(mod.clean_modules(Tables(spark, root).modules), as_of, tz, days)
    return recent.select("module_key", "mod_time")


def recent_cve_modules_job(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, tz: str = "UTC", days: int = 7
) -> DataFrame:
    """CVE references of modules changed in the last ``days`` days before ``as_of``."""
    return mod.recent_cve_modules(Tables(spark, root).modules, as_of, tz, days, "cve-")


def module_reference_report_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export every module reference as JSON records ordered by ``mod_time``; return the rows.

    The export is written to ``out_dir`` (a fresh folder under the checkpoint root by default).
    """
    rows = mod.module_reference_report(Tables(spark, root).modules)
    target = out_dir or new_run_dir(spark, "module_reference_report")
    ordered = rows.orderBy(
        F.col("mod_time").asc_nulls_last(), F.col("reference").asc_nulls_last(), F.col("path").asc_nulls_last()
    )
    write_json_records(ordered, f"{target}/module_refs")
    return rows


def module_refs_first_sighting_job(spark: SparkSession, root: str) -> DataFrame:
    """Each canonical id of the catalogue with its module count and earliest repository sighting."""
    t = Tables(spark, root)
    ids = mod.catalogue_ids(t.modules)
    overall = first_overall(first_sightings(_sightings(t), "db", shift=True))
    return ids.join(overall.select("reference", "project_name", "hash", "author_date"), "reference", "left")


# Reference SQL (DuckDB, tables registered as views under their names); the tests compare the
# jobs above with these statements. The whitespace class spells out every character Python's
# str.split() breaks on, since DuckDB's \s is ASCII-only.
_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+"

CLEAN_MODULES_SQL = f"""
SELECT module_key, name, fullname, path,
       trim(regexp_replace(description, '{_SPACE}', ' ', 'g')) AS description,
       CAST(try_strptime(disclosure_date, '%Y-%m-%d') AS TIMESTAMP) AS disclosure_date,
       try_strptime(mod_time, '%Y-%m-%d %H:%M:%S %z') AS mod_time,
       'metasploit_framework_db' AS source
FROM modules"""

RECENT_WINDOW_SQL = """
SELECT module_key, try_strptime(mod_time, '%Y-%m-%d %H:%M:%S %z') AS mod_time
FROM modules
WHERE try_strptime(mod_time, '%Y-%m-%d %H:%M:%S %z') >= TIMESTAMPTZ '2026-12-21 00:00:00+00'"""

_NORMALIZED = canonical_sql("upper(x)")
_EXPANDED = f"""
elements AS (SELECT module_key, name, fullname, unnest("references") AS ref FROM modules),
expanded AS (
  SELECT module_key, name, fullname, ref AS reference FROM elements
  UNION ALL
  SELECT module_key, name, fullname,
         unnest(list_distinct(list_transform(regexp_extract_all(ref, '{ID_RE2}'), lambda x: {_NORMALIZED}))) AS reference
  FROM elements)"""

EXPAND_REFERENCES_SQL = f"""WITH {_EXPANDED.strip()}
SELECT module_key, name, fullname, reference FROM expanded"""

_REFERENCE_ROWS = f"""WITH {_EXPANDED.strip()},
cleaned AS (
  SELECT e.reference, trim(regexp_replace(m.description, '{_SPACE}', ' ', 'g')) AS description,
         CAST(try_strptime(m.disclosure_date, '%Y-%m-%d') AS TIMESTAMP) AS disclosure_date, m.fullname,
         try_strptime(m.mod_time, '%Y-%m-%d %H:%M:%S %z') AS mod_time, m.name, m.path
  FROM expanded e JOIN modules m USING (module_key)),
distinct_rows AS (SELECT DISTINCT * FROM cleaned)"""

DEDUP_MODULE_REFS_SQL = _REFERENCE_ROWS + """
SELECT reference, disclosure_date, mod_time, path, description FROM distinct_rows"""

RECENT_CVE_MODULES_SQL = _REFERENCE_ROWS + """
SELECT reference, disclosure_date, mod_time, path, description FROM distinct_rows
WHERE mod_time >= TIMESTAMPTZ '2026-12-24 00:00:00+00' AND starts_with(lower(reference), 'cve-')"""

EXTRACT_CUSTOM_SQL = """
SELECT module_key, edb FROM (
  SELECT module_key,
         list_sort(list_distinct(flatten(list_transform("references",
           lambda r: list_transform(regexp_extract_all(r, '(?i)EDB-[0-9]+'), lambda x: upper(x)))))) AS edb
  FROM modules)
WHERE len(edb) > 0"""

FILTER_ID_PREFIX_SQL = f"""WITH {_EXPANDED.strip()}
SELECT module_key, name, fullname, reference FROM expanded WHERE starts_with(lower(reference), 'cve-')"""

MODULE_REFS_FIRST_SIGHTING_SQL = sightings_report_sql(True) + f""",
overall AS (
  SELECT *, row_number() OVER (PARTITION BY reference ORDER BY author_date ASC NULLS LAST, hash, project_name) AS o
  FROM report),
elements AS (SELECT module_key, unnest("references") AS ref FROM modules),
catalogue AS (
  SELECT reference, count(DISTINCT module_key) AS modules FROM (
    SELECT module_key, unnest(list_transform(regexp_extract_all(ref, '{ID_RE2}'), lambda x: {_NORMALIZED})) AS reference
    FROM elements)
  GROUP BY reference)
SELECT c.reference, c.modules, o.project_name, o.hash, o.author_date
FROM catalogue c LEFT JOIN (SELECT * FROM overall WHERE o = 1) o USING (reference)"""
