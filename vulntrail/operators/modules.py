"""Module catalogue operators: references expanded to ids, cleaned fields, recency and prefix filters.

All of these are per-row (``explode`` and column expressions) except the final distinct, so the
catalogue is processed where it is read and shuffled once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulntrail.functions.dates import parse_mod_time, parse_naive_date, recent_cutoff
from vulntrail.functions.identifiers import WHITESPACE, extract_custom, normalize_id, raw_matches

# Label written on every cleaned module row.
MODULE_SOURCE = "metasploit_framework_db"

EXPLOIT_DB_PATTERN = "EDB-[0-9]+"

REPORT_COLUMNS = ["reference", "disclosure_date", "mod_time", "path", "description"]


def collapse_whitespace(text) -> F.Column:
    """Each run of white space (Unicode sense) becomes one space; ends trimmed; null stays null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.trim(F.regexp_replace(col, "(?U)" + WHITESPACE + "+", " "))


def clean_modules(modules: DataFrame) -> DataFrame:
    """Module rows with collapsed descriptions, parsed dates and the source label.

    ``disclosure_date`` becomes a ``timestamp_ntz`` midnight; ``mod_time`` the instant it names.
    """
    return modules.withColumns(
        {
            "description": collapse_whitespace("description"),
            "disclosure_date": parse_naive_date("disclosure_date"),
            "mod_time": parse_mod_time("mod_time"),
            "source": F.lit(MODULE_SOURCE),
        }
    )


def _ids_in_reference(ref: F.Column) -> F.Column:
    return F.array_distinct(F.transform(raw_matches(ref), normalize_id))


def expand_references(modules: DataFrame) -> DataFrame:
    """One row per reference element as written, plus one per distinct canonical id inside it.

    A null or empty list gives no rows; a repeated element repeats its rows. The other columns of
    the module are carried along unchanged.
    """
    element = modules.withColumn("__ref", F.explode("references"))
    expanded = element.withColumn(
        "reference", F.explode(F.concat(F.array("__ref"), _ids_in_reference(F.col("__ref"))))
    )
    return expanded.drop("__ref")


def module_references(modules: DataFrame) -> DataFrame:
    """Expanded references with cleaned module fields, made distinct over the module fields.

    Distinct runs over reference, description, disclosure_date, fullname, mod_time, name, path and
    source, before any projection, so twin modules that differ only in name stay two rows.
    """
    cleaned = clean_modules(expand_references(modules))
    keys = ["reference", "description", "disclosure_date", "fullname", "mod_time", "name", "path", "source"]
    return cleaned.select(*keys).distinct()


def module_reference_report(modules: DataFrame) -> DataFrame:
    """Every module reference and canonical id, projected to the five export columns.

    The projection comes after the distinct and is not made distinct again.
    """
    return module_references(modules).select(*REPORT_COLUMNS)


def recent_window(
    df: DataFrame, as_of: dt.date | str, tz: str = "UTC", days: int = 7, column: str = "mod_time"
) -> DataFrame:
    """Rows whose ``column`` is at or after local midnight of ``as_of`` minus ``days``.

    There is no upper bound; ``days`` of zero or less keeps every row.
    """
    cutoff = recent_cutoff(as_of, tz, days)
    if cutoff is None:
        return df
    return df.filter(F.col(column) >= F.lit(cutoff).cast("timestamp"))


def filter_id_prefix(df: DataFrame, prefix: str = "cve-", column: str = "reference") -> DataFrame:
    """Rows whose ``column`` starts with ``prefix``, ignoring case; repeats stay."""
    return df.filter(F.lower(F.col(column)).startswith(prefix.lower()))


def recent_cve_modules(
    modules: DataFrame, as_of: dt.date | str, tz: str = "UTC", days: int = 7, prefix: str = "cve-"
) -> DataFrame:
    """Report rows of recently changed modules whose reference starts with ``prefix``."""
    recent = recent_window(module_reference_report(modules), as_of, tz, days)
    return filter_id_prefix(recent, prefix)


def extract_module_matches(
    modules: DataFrame, pattern: str, normalizer=F.upper, name: str = "matches"
) -> DataFrame:
    """Per module, the sorted distinct normalised matches of ``pattern`` across its references.

    Modules without a match (including null or empty references) give no row.
    """
    per_element = F.transform(
        F.coalesce("references", F.array().cast("array<string>")),
        lambda r: extract_custom(r, pattern, normalizer),
    )
    found = F.array_sort(F.array_distinct(F.flatten(per_element)))
    out = modules.select("module_key", found.alias(name))
    return out.filter(F.size(name) > 0)


def module_ids(modules: DataFrame, *kept: str) -> DataFrame:
    """Canonical ids in the references of each module: ``module_key, reference`` and the columns ``kept``; may repeat."""
    elements = modules.select("module_key", *kept, F.explode("references").alias("ref"))
    ids = elements.select("module_key", *kept, F.explode(raw_matches("ref")).alias("raw"))
    return ids.select("module_key", *kept, normalize_id("raw").alias("reference"))


def catalogue_ids(modules: DataFrame) -> DataFrame:
    """Distinct canonical ids in module references with how many distinct modules hold each."""
    return module_ids(modules).groupBy("reference").agg(F.count_distinct("module_key").alias("modules"))


def reference_crosswalk(modules: DataFrame) -> DataFrame:
    """CVE ids and the ids of other databases that modules list together: ``cve, other_id, modules, cves``.

    ``modules`` counts the modules that list both. ``cves`` counts the CVE ids that go with this
    ``other_id`` anywhere, so 1 means that it translates to one CVE id. Exploit-DB references count
    as ids of another database. Modules without references give nothing.
    """
    elements = modules.select("module_key", F.explode("references").alias("ref"))
    exploits = elements.select("module_key", F.explode(extract_custom("ref", EXPLOIT_DB_PATTERN, F.upper)).alias("reference"))
    ids = module_ids(modules).unionByName(exploits).distinct()
    cves = ids.filter(F.col("reference").startswith("CVE-")).withColumnRenamed("reference", "cve")
    others = ids.filter(~F.col("reference").startswith("CVE")).withColumnRenamed("reference", "other_id")
    pairs = cves.join(others, "module_key").groupBy("cve", "other_id").agg(F.count(F.lit(1)).alias("modules"))
    return pairs.withColumn("cves", F.count(F.lit(1)).over(Window.partitionBy("other_id")))
