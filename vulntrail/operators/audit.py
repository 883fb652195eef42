"""Checks of stored tags and of exported tables against one another, and ids over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from vulntrail.functions.identifiers import normalize_id, raw_matches, reftype
from vulntrail.operators.commits import COMMIT_KEY, add_min_date, dedup_commits
from vulntrail.operators.firsts import mentioned_commits
from vulntrail.operators.mentions import commit_mentions, line_hits
from vulntrail.operators.tags import unique_tags

_ID = ["project_name", "reference"]


def audit_first_seen_tags(commits: DataFrame, file_changes: DataFrame, repo_tags: DataFrame) -> DataFrame:
    """Each tag that names an id, and each id without one, against the commit that the tag should have.

    That is the earliest-authored commit of the project that mentions the id. ``status`` is ``right``,
    ``in_history_order`` (the tag has the first commit in history instead), ``wrong``, ``unfounded`` (no commit mentions the id) or
    ``missing``. A tag names an id if a spelling matches all of its name.
    """
    mentions = mentioned_commits(dedup_commits(commits), line_hits(file_changes), "author_date", "commit_seq")
    firsts = mentions.groupBy(*_ID).agg(
        F.min_by("hash", F.struct(F.isnull("author_date"), "author_date", "hash")).alias("first_hash"),
        F.min_by("hash", F.struct("commit_seq", "hash")).alias("in_history"),
    )
    raw = F.get(raw_matches("tag_name"), F.lit(0))
    named = unique_tags(repo_tags).filter(raw == F.col("tag_name"))
    tags = named.select("project_name", normalize_id("tag_name").alias("reference"), "tag_name", F.col("hash").alias("tag_hash"))
    status = (
        F.when(F.col("tag_name").isNull(), "missing")
        .when(F.col("first_hash").isNull(), "unfounded")
        .when(F.col("tag_hash") == F.col("first_hash"), "right")
        .when(F.col("tag_hash") == F.col("in_history"), "in_history_order")
        .otherwise("wrong")
    )
    return tags.join(firsts, _ID, "full_outer").select(*_ID, "tag_name", "tag_hash", "first_hash", status.alias("status"))


def failed_checks(sources: DataFrame, commits: DataFrame, file_changes: DataFrame, branch_commits: DataFrame, repo_tags: DataFrame) -> DataFrame:
    """How many records of each project fail which check of the exports: ``project_name, check, records``.

    Equal rows of a table count once. Of a file change's lines only a hash and their number leave the scan.
    """
    c = dedup_commits(commits)
    keys = c.select(*COMMIT_KEY)
    changes = file_changes.select(
        *COMMIT_KEY, "old_path", "new_path", "change_type", "removed", F.size("deleted").alias("lines"), F.xxhash64("added", "deleted").alias("text")
    ).distinct()
    branches, tags = branch_commits.distinct(), repo_tags.distinct()
    own = F.array_distinct(F.filter(F.coalesce("parents", F.array()), lambda p: p.isNotNull()))
    seqs = c.select(*COMMIT_KEY, "commit_seq")
    pairs = c.select("project_name", "commit_seq", F.explode(own).alias("parent"))
    parents = pairs.join(seqs.select("project_name", F.col("hash").alias("parent"), F.col("commit_seq").alias("parent_seq")), ["project_name", "parent"], "left")
    failing = {
        "unknown_project": c.join(sources.select("project_name"), "project_name", "left_anti"),
        "change_without_commit": changes.join(keys, COMMIT_KEY, "left_anti"),
        "branch_without_commit": branches.join(keys, COMMIT_KEY, "left_anti"),
        "tag_without_commit": tags.join(keys, COMMIT_KEY, "left_anti"),
        "commit_without_branch": keys.join(branches, COMMIT_KEY, "left_anti"),
        "parent_missing": parents.filter("parent_seq is null"),
        "parent_not_earlier": parents.filter("parent_seq >= commit_seq"),
        "merge_differs": c.filter(~F.col("merge").eqNullSafe(F.size(own) >= 2)),
        "removed_differs": changes.filter(~F.col("removed").eqNullSafe(F.greatest("lines", F.lit(0)))),
    }
    counted = [rows.groupBy("project_name", F.lit(check).alias("check")).agg(F.count(F.lit(1)).alias("records")) for check, rows in failing.items()]
    out = counted[0]
    for more in counted[1:]:
        out = out.unionByName(more)
    return out


def reference_timeline(commits: DataFrame, file_changes: DataFrame) -> DataFrame:
    """For each id family and month: new ids, all ids so far, and the commits that mention one.

    An id is new in the month, in UTC, of the earliest commit of any repository that mentions it. A
    family's months run from its first mention to the last of any family, also those without any.
    """
    dated = add_min_date(commits).filter("min_date is not null")
    day = F.to_date(F.to_utc_timestamp("min_date", F.current_timezone()))
    mentions = commit_mentions(commits, file_changes).select(*COMMIT_KEY, "reference").distinct().join(dated, COMMIT_KEY)
    monthly = mentions.select("hash", "reference", reftype("reference").alias("reftype"), F.trunc(day, "month").alias("month"))
    commits_in = monthly.groupBy("reftype", "month").agg(F.count_distinct("hash").alias("commits"))
    new = monthly.groupBy("reftype", "reference").agg(F.min("month").alias("month")).groupBy("reftype", "month").agg(F.count(F.lit(1)).alias("new_ids"))
    counts = commits_in.join(new, ["reftype", "month"], "left")
    # A few rows for each family and month from here on.
    next_month = F.lead("month").over(Window.partitionBy("reftype").orderBy("month"))
    end = F.coalesce(next_month, F.add_months(F.max("month").over(Window.partitionBy(F.lit(0))), 1))
    gaps = counts.withColumn("months", F.sequence("month", F.add_months(end, -1), F.expr("interval 1 month")))
    filled = gaps.select("reftype", F.posexplode("months").alias("nth", "month"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("new_ids", "commits")))
    real = lambda c: F.when(F.col("nth") == 0, F.col(c)).otherwise(F.lit(0).cast("bigint"))
    so_far = Window.partitionBy("reftype").orderBy("month")
    return filled.select("reftype", "month", real("new_ids").alias("new_ids"), F.sum(real("new_ids")).over(so_far).alias("total_ids"), real("commits").alias("commits"))
