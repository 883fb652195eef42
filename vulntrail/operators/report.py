"""The first-sighting report over the sightings table, and its filters and derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulntrail.functions.dates import earlier_of, shift_by_offset
from vulntrail.functions.identifiers import reftype
from vulntrail.functions.paths import has_path_segment
from vulntrail.operators.commits import COMMIT_KEY
from vulntrail.operators.common import first_per_group

REPORT_COLUMNS = [
    "reference", "min_date", "reftype", "fpath", "project_name", "data_source", "hash", "msg",
    "author_name", "author_email", "author_date", "committer_name", "committer_email",
    "committer_date",
]
# Those that are the same in all rows of a commit and that nothing is ranked by.
COMMIT_TEXTS = ["data_source", "msg", "author_name", "author_email", "committer_name", "committer_email"]


def exclude_path_segment(sightings: DataFrame, segment: str = "db") -> DataFrame:
    """Drop rows whose ``fpath`` has a ``/``-separated part equal to ``segment``.

    ``db/a`` and ``dev/db/x`` go; ``dbx/a``, ``DB/a``, null paths and ``COMMIT_MSG`` stay.
    """
    return sightings.filter(~has_path_segment("fpath", segment))


def add_reftype(sightings: DataFrame) -> DataFrame:
    """Family label of each reference (``MS08-067`` gives ``MS08``, ``VU#12`` gives ``VU``)."""
    return sightings.withColumn("reftype", reftype("reference"))


def apply_offsets(sightings: DataFrame) -> DataFrame:
    """Add each role's zone offset to its date, as the report does, and drop the offsets."""
    return sightings.withColumns(
        {
            "author_date": shift_by_offset("author_date", "author_timezone"),
            "committer_date": shift_by_offset("committer_date", "committer_timezone"),
        }
    ).drop("author_timezone", "committer_timezone")


def consolidate_files(rows: DataFrame, by_project: bool = False) -> DataFrame:
    """One row per ``(reference, hash)``: its distinct files, other fields from one chosen row.

    ``fpath`` becomes the sorted distinct non-null paths; the other columns come from the row with
    the smallest ``project_name``, then ``fpath``. Grouping is across projects, so a commit shared
    by forks counts once; ``by_project=True`` adds ``project_name`` to the key. It is one aggregate,
    which combines rows before the shuffle.
    """
    keys = ["reference", "hash"] + (["project_name"] if by_project else [])
    others = [c for c in rows.columns if c not in (*keys, "fpath")]
    order = F.struct(F.isnull("project_name"), "project_name", F.isnull("fpath"), "fpath")
    grouped = rows.groupBy(*keys).agg(
        F.array_sort(F.collect_set("fpath")).alias("fpath"), F.min_by(F.struct(*others), order).alias("__first")
    )
    return grouped.select(*keys, "fpath", "__first.*")


def report_rows(sightings: DataFrame, segment: str = "db", shift: bool = True) -> DataFrame:
    """Sightings filtered, dated and labelled for the report, one row per sighting."""
    rows = exclude_path_segment(sightings, segment)
    rows = apply_offsets(rows) if shift else rows.drop("author_timezone", "committer_timezone")
    rows = add_reftype(rows).withColumn("min_date", earlier_of("author_date", "committer_date"))
    return rows.select(*REPORT_COLUMNS)


def first_sightings(sightings: DataFrame, segment: str = "db", shift: bool = True) -> DataFrame:
    """Earliest sighting of each id in each project, with that commit's files, without ``COMMIT_TEXTS``.

    Rows under a ``segment`` directory are dropped; dates are shifted by their offsets unless
    ``shift`` is false (then they stay true UTC instants). After consolidating files per
    ``(reference, hash)``, the group with the smallest ``min_date`` (ties: smallest hash) is kept
    for each ``(reference, project_name)``.
    """
    return first_per_group(
        consolidate_files(report_rows(sightings, segment, shift).drop(*COMMIT_TEXTS)),
        ["reference", "project_name"],
        [F.col("min_date").asc_nulls_last(), F.col("hash").asc()],
    )


def with_commit_texts(first: DataFrame, commits: DataFrame) -> DataFrame:
    """``first`` with the ``COMMIT_TEXTS`` of its commits. ``commits`` holds each commit once."""
    return first.join(commits.select(*COMMIT_KEY, *COMMIT_TEXTS), COMMIT_KEY)


def first_sighting_report(
    sightings: DataFrame, segment: str = "db", shift: bool = True, commits: DataFrame | None = None
) -> DataFrame:
    """The rows of ``first_sightings`` with all columns of the report.

    A commit's message stands in each of its sightings, so rows are chosen without it and it is joined at the
    end: from ``commits``, flattened and each once, or else from the sightings.
    """
    commits = sightings.dropDuplicates(COMMIT_KEY) if commits is None else commits
    return with_commit_texts(first_sightings(sightings, segment, shift), commits).select(*REPORT_COLUMNS)


def filter_reftype(report: DataFrame, family: str = "CVE") -> DataFrame:
    """Rows of one id family, for a separate export."""
    return report.filter(F.col("reftype") == family)


def first_overall(report: DataFrame) -> DataFrame:
    """Per id, the earliest-authored row among the per-project winners (ties: hash, project)."""
    top = first_per_group(
        report,
        ["reference"],
        [F.col("author_date").asc_nulls_last(), F.col("hash").asc(), F.col("project_name").asc()],
    )
    return top.select("reference", "project_name", "hash", "author_date", "min_date")


def reference_family_counts(sightings: DataFrame) -> DataFrame:
    """Per project and id family: distinct ids, distinct commits and sighting rows."""
    return (
        add_reftype(sightings)
        .groupBy("project_name", "reftype")
        .agg(
            F.count_distinct("reference").alias("ids"),
            F.count_distinct("hash").alias("commits"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
