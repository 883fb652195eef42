"""Which commit first mentioned an id: by author date, by history order, by earliest date.

Each is a top-1 per group; ``first_per_group`` plans them as a WindowGroupLimit, which keeps
one row per key in each map task before the shuffle, so a hot id does not overload one reducer.
Ties break on ``hash`` (then ``project_name``), with null dates last, so results are fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulntrail.functions.dates import earlier_of
from vulntrail.operators.commits import COMMIT_KEY, dedup_commits
from vulntrail.operators.common import first_per_group
from vulntrail.operators.mentions import line_hits, message_hits


def mentioned_commits(unique: DataFrame, found: DataFrame, *columns: str) -> DataFrame:
    """Distinct ``(project_name, hash, reference)`` mentions with the named commit columns.

    ``unique`` holds deduplicated commits, ``found`` the mentions in added lines. The location is dropped before the distinct, so a
    commit counts once per id; changes of commits missing from ``unique`` drop out in the join.
    """
    columns_of_hits = [*COMMIT_KEY, "reference"]
    hits = message_hits(unique).select(*columns_of_hits).unionByName(found.select(*columns_of_hits)).distinct()
    return hits.join(unique.select(*COMMIT_KEY, *columns), COMMIT_KEY, "inner")


def first_by_author_date(commits: DataFrame, file_changes: DataFrame) -> DataFrame:
    """Per project and id, the earliest-authored commit mentioning it (ties: smallest hash)."""
    m = mentioned_commits(dedup_commits(commits), line_hits(file_changes), "author_date")
    top = first_per_group(
        m, ["project_name", "reference"], [F.col("author_date").asc_nulls_last(), F.col("hash").asc()]
    )
    return top.select("project_name", "reference", "hash", "author_date")


def first_in_history(commits: DataFrame, file_changes: DataFrame) -> DataFrame:
    """Per project and id, the first mentioning commit in history order (``commit_seq``)."""
    m = mentioned_commits(dedup_commits(commits), line_hits(file_changes), "commit_seq")
    top = first_per_group(m, ["project_name", "reference"], [F.col("commit_seq").asc(), F.col("hash").asc()])
    return top.select("project_name", "reference", "hash", "commit_seq")


def first_per_project(commits: DataFrame, file_changes: DataFrame) -> DataFrame:
    """Per id and project, the commit with the earliest of author and committer date (unshifted)."""
    unique = dedup_commits(commits).withColumn("min_date", earlier_of("author_date", "committer_date"))
    m = mentioned_commits(unique, line_hits(file_changes), "min_date")
    top = first_per_group(
        m, ["reference", "project_name"], [F.col("min_date").asc_nulls_last(), F.col("hash").asc()]
    )
    return top.select("reference", "project_name", "hash", "min_date")
