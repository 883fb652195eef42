"""File-level facts from commit exports: when each path first appeared, attached to mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulntrail.operators.commits import COMMIT_KEY, dedup_commits
from vulntrail.operators.common import first_per_group
from vulntrail.operators.graph import connected_components
from vulntrail.operators.mentions import MESSAGE_LOCATION, line_hits


def file_init_dates(commits: DataFrame, file_changes: DataFrame) -> DataFrame:
    """For each path of each project, both dates of the first commit in history order touching it.

    A commit touches the old and the new path of each of its changes (null paths ignored); both
    dates come from that one commit, not two minima. Renames are not followed. Patch lines are
    projected away before the join, and the hot paths (an index file touched by many commits)
    are reduced map-side by the top-1.
    """
    unique = dedup_commits(commits).select(*COMMIT_KEY, "commit_seq", "author_date", "committer_date")
    paths = file_changes.select(
        *COMMIT_KEY, F.explode(F.array_distinct(F.array("old_path", "new_path"))).alias("path")
    ).filter(F.col("path").isNotNull())
    touched = paths.join(unique, COMMIT_KEY, "inner")
    first = first_per_group(touched, ["project_name", "path"], [F.col("commit_seq").asc(), F.col("hash").asc()])
    return first.select("project_name", "path", "author_date", "committer_date")


def with_file_dates(mentions: DataFrame, init_dates: DataFrame) -> DataFrame:
    """Mentions with their file's creation dates; the message location and unknown paths get null.

    Every message mention of a project has the same location, so these rows carry their commit in
    the join key: they match no path, and no task gets all of them.
    """
    key = F.when(F.col("fpath") == MESSAGE_LOCATION, F.array("fpath", "hash")).otherwise(F.array("fpath"))
    dates = init_dates.select(
        "project_name",
        F.array("path").alias("__path"),
        F.col("author_date").alias("file_author_init_date"),
        F.col("committer_date").alias("file_committer_init_date"),
    )
    return mentions.withColumn("__path", key).join(dates, ["project_name", "__path"], "left").drop("__path")


def exploit_file_index(commits: DataFrame, file_changes: DataFrame, work_dir: str) -> DataFrame:
    """One row for each file and id in its added lines, each file followed through its renames.

    Paths of a project that renames join, directly or through others, are one file. ``hash`` and ``author_date`` are
    of the first commit in history that adds the id; ``names`` are all paths of the file, ``path`` its last one, and
    ``deleted`` says whether the last commit on it removed it. The renames' links are stored under ``work_dir``.
    """
    dated = dedup_commits(commits).select(*COMMIT_KEY, "commit_seq", "author_date")
    changes = file_changes.select(*COMMIT_KEY, "old_path", "new_path", "change_type").distinct().join(dated, COMMIT_KEY)
    at = lambda path: F.struct("project_name", F.col(path).alias("path"))
    renames = changes.filter("change_type = 'RENAME' and old_path is not null and new_path is not null")
    renamed = connected_components(renames.select(at("old_path").alias("a"), at("new_path").alias("b")), work_dir)
    renamed = renamed.select("node.project_name", F.col("node.path").alias("any_path"), F.col("component.path").alias("file"))

    def of_files(rows: DataFrame) -> DataFrame:
        """Rows with ``any_path`` and the ``file`` it belongs to, named by that file's smallest path."""
        own = rows.filter("any_path is not null").join(renamed, ["project_name", "any_path"], "left")
        return own.withColumn("file", F.coalesce("file", "any_path"))

    file = ["project_name", "file"]
    touched = of_files(changes.withColumn("any_path", F.coalesce("new_path", "old_path")))
    latest = F.min(F.struct((-F.col("commit_seq")).alias("newest"), (F.col("change_type") == "DELETE").alias("deleted"), F.col("any_path").alias("path")))
    last = touched.groupBy(*file).agg(latest.alias("last")).select(*file, "last.path", "last.deleted")
    names = renamed.groupBy(*file).agg(F.array_sort(F.collect_set("any_path")).alias("names"))
    found = of_files(line_hits(file_changes).withColumnRenamed("fpath", "any_path").distinct().join(dated, COMMIT_KEY))
    first = found.groupBy(*file, "reference").agg(F.min(F.struct("commit_seq", "hash", "author_date")).alias("first"))
    return first.join(last, file).join(names, file, "left").select(
        "project_name", "path", "reference", F.coalesce("names", F.array("file")).alias("names"), "first.hash", "first.author_date", "deleted"
    )
