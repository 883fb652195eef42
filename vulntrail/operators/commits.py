"""Commit-level operators: deduplication, flattening, branch membership and date columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulntrail.functions.dates import earlier_of, shift_by_offset
from vulntrail.operators.common import empty_strings, first_per_group

COMMIT_KEY = ["project_name", "hash"]


def dedup_commits(commits: DataFrame) -> DataFrame:
    """One row per commit ``(project_name, hash)``: the row with the smallest ``commit_seq``.

    Exact repeated rows collapse; when rows of one commit differ, the oldest position in history
    wins. The shuffle is on the commit key, which later joins on the same key reuse.
    """
    return first_per_group(commits, COMMIT_KEY, [F.col("commit_seq").asc()])


def commit_keys(commits: DataFrame) -> DataFrame:
    """Distinct ``(project_name, hash)`` with the commit's ``commit_seq`` (its smallest)."""
    return commits.groupBy(*COMMIT_KEY).agg(F.min("commit_seq").alias("commit_seq"))


def flatten_commits(commits: DataFrame, sources: DataFrame) -> DataFrame:
    """Deduplicated commits with author and committer flattened and repository fields attached.

    ``project_path`` and ``data_source`` come from ``sources`` by ``project_name``. The sources
    table has one row per configured repository, so Spark's runtime size check (adaptive
    execution) turns that join into a broadcast without a hint.
    """
    repo = sources.select("project_name", "project_path", "data_source").dropDuplicates(["project_name"])
    c = dedup_commits(commits)
    flat = c.select(
        "project_name",
        "hash",
        "commit_seq",
        "msg",
        F.col("author.name").alias("author_name"),
        F.col("author.email").alias("author_email"),
        "author_date",
        "author_timezone",
        F.col("committer.name").alias("committer_name"),
        F.col("committer.email").alias("committer_email"),
        "committer_date",
        "committer_timezone",
        "merge",
        "parents",
    )
    return flat.join(repo, "project_name", "left")


def branch_membership(branch_commits: DataFrame) -> DataFrame:
    """Per commit: sorted distinct branches holding it and whether one of them is the main branch.

    A partial aggregate runs before the shuffle, so repeated membership rows collapse map-side.
    """
    return branch_commits.groupBy(*COMMIT_KEY).agg(
        F.array_sort(F.collect_set("branch")).alias("branches"),
        F.bool_or(F.coalesce(F.col("is_main"), F.lit(False))).alias("in_main_branch"),
    )


def with_branches(commits: DataFrame, branch_commits: DataFrame) -> DataFrame:
    """Every distinct commit with its branches (empty when none) and ``in_main_branch``."""
    keys = commits.select(*COMMIT_KEY).distinct()
    return attach_branches(keys, branch_membership(branch_commits))


def attach_branches(df: DataFrame, membership: DataFrame) -> DataFrame:
    """Left-join branch membership on the commit key, defaulting to no branches."""
    return (
        df.join(membership, COMMIT_KEY, "left")
        .withColumn("branches", F.coalesce("branches", empty_strings()))
        .withColumn("in_main_branch", F.coalesce("in_main_branch", F.lit(False)))
    )


def add_min_date(commits: DataFrame) -> DataFrame:
    """Per commit, the earlier of its author and committer dates (a null one ignored)."""
    c = dedup_commits(commits)
    return c.select(*COMMIT_KEY, earlier_of("author_date", "committer_date").alias("min_date"))


def shift_dates(commits: DataFrame) -> DataFrame:
    """Per commit, each role's date plus its zone offset in seconds, offsets dropped.

    Offsets are seconds west of UTC, so the result is neither UTC nor local time; reports that
    group by these values reproduce that arithmetic on purpose.
    """
    c = dedup_commits(commits)
    return c.select(
        *COMMIT_KEY,
        shift_by_offset("author_date", "author_timezone").alias("author_date"),
        shift_by_offset("committer_date", "committer_timezone").alias("committer_date"),
    )


def orphan_file_changes(commits: DataFrame, file_changes: DataFrame) -> DataFrame:
    """File-change rows whose commit is missing from the commit export (repeats once).

    Where the rows are read, their patch lines become a hash and counts, which tell repeated rows
    from others, so no patch text is shuffled.
    """
    columns = ["project_name", "hash", "old_path", "new_path", "change_type"]
    narrow = file_changes.select(
        *columns,
        F.size(F.coalesce("added", F.array())).cast("int").alias("added_lines"),
        F.struct(F.col("added").isNull(), F.size("deleted"), "removed", F.xxhash64("added", "deleted")).alias("lines"),
    )
    missing = narrow.join(commits.select(*COMMIT_KEY).distinct(), COMMIT_KEY, "left_anti")
    return missing.distinct().select(*columns, "added_lines")
