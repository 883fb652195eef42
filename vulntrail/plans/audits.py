"""Jobs that search and check the history: a caller's pattern, missed ids, stored tags, exports, and ids over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulntrail.operators import audit, search
from vulntrail.operators.files import exploit_file_index
from vulntrail.session import new_run_dir
from vulntrail.sources.tables import Tables


def search_history_job(spark: SparkSession, root: str, pattern: str = "EDB-[0-9]+") -> DataFrame:
    """Every match of ``pattern`` in messages and added lines, with its commit, file and line."""
    t = Tables(spark, root)
    return search.search_history(t.commits, t.file_changes, pattern)


def missed_identifiers_job(spark: SparkSession, root: str) -> DataFrame:
    """What looks like an id of a known family but isn't recognised, to find missing spellings."""
    t = Tables(spark, root)
    return search.missed_identifiers(t.commits, t.file_changes)


def audit_first_seen_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether each stored first-seen tag is at the right commit, and which ids lack one."""
    t = Tables(spark, root)
    return audit.audit_first_seen_tags(t.commits, t.file_changes, t.repo_tags)


def validate_exports_job(spark: SparkSession, root: str) -> DataFrame:
    """How many records of each repository's exports fail which check, before they are mined."""
    t = Tables(spark, root)
    return audit.failed_checks(t.repo_sources, t.commits, t.file_changes, t.branch_commits, t.repo_tags)


def reference_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    """New ids, all ids so far and mentioning commits for each id family and month."""
    t = Tables(spark, root)
    return audit.reference_timeline(t.commits, t.file_changes)


def exploit_file_index_job(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Which files cover which ids, each file followed through its renames."""
    t = Tables(spark, root)
    return exploit_file_index(t.commits, t.file_changes, work_dir or new_run_dir(spark, "file_index"))
