"""First-seen tag index, checkpoints and incremental batches.

The tag index maps ``(project_name, tag_name)`` to a commit hash; ids are tagged at the commit that
first mentioned them. Checkpoint tags (``last_run``, ``simple_driller``) mark where earlier runs
stopped. Batches and tag merges are joins and top-1 aggregates on these small keyed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulntrail.operators.commits import COMMIT_KEY, commit_keys, dedup_commits
from vulntrail.operators.common import first_per_group
from vulntrail.operators.firsts import mentioned_commits

LAST_RUN = "last_run"
SIMPLE_DRILLER = "simple_driller"
TAG_COLUMNS = ["project_name", "tag_name", "hash", "source"]


def unique_tags(repo_tags: DataFrame) -> DataFrame:
    """One row per ``(project_name, tag_name)``; rows equal on that key are copies."""
    return repo_tags.select("project_name", "tag_name", "hash").dropDuplicates(["project_name", "tag_name"])


def checkpoint_positions(commits: DataFrame, repo_tags: DataFrame, name: str = LAST_RUN) -> DataFrame:
    """Per project with a ``name`` tag: its hash and that commit's ``commit_seq`` (null if absent)."""
    tags = unique_tags(repo_tags).filter(F.col("tag_name") == name)
    keyed = tags.join(commit_keys(commits), COMMIT_KEY, "left")
    return keyed.select("project_name", F.col("hash").alias("checkpoint_hash"), F.col("commit_seq").alias("checkpoint_seq"))


def commits_since(commits: DataFrame, repo_tags: DataFrame, name: str = LAST_RUN) -> DataFrame:
    """Commits after each project's ``name`` checkpoint in history order, or all without one.

    A checkpoint whose hash is not among the project's commits counts as no checkpoint. There is at
    most one checkpoint for each configured repository, so they are broadcast and commits stay put.
    """
    keys = commit_keys(commits)
    marks = checkpoint_positions(commits, repo_tags, name).select("project_name", "checkpoint_seq")
    joined = keys.join(F.broadcast(marks), "project_name", "left")
    batch = joined.filter(F.col("checkpoint_seq").isNull() | (F.col("commit_seq") > F.col("checkpoint_seq")))
    return batch.select("project_name", "hash", "commit_seq")


def restrict_to(commits: DataFrame, batch: DataFrame) -> DataFrame:
    """Commit rows whose key is in ``batch``."""
    return commits.join(batch.select(*COMMIT_KEY), COMMIT_KEY, "left_semi")


def new_references(mentions: DataFrame, repo_tags: DataFrame) -> DataFrame:
    """Ids mentioned but not yet tags of their project, with how many (commit, file) mention each.

    Tag names compare exactly (case-sensitive); every tag of the project counts.
    """
    tags = unique_tags(repo_tags).select("project_name", F.col("tag_name").alias("reference"))
    fresh = mentions.join(tags, ["project_name", "reference"], "left_anti")
    pairs = fresh.select("project_name", "reference", "hash", "fpath").distinct()
    return pairs.groupBy("project_name", "reference").agg(F.count(F.lit(1)).alias("mentions"))


def tag_first_mentions(
    commits: DataFrame, found: DataFrame, repo_tags: DataFrame, name: str = SIMPLE_DRILLER
) -> DataFrame:
    """New ids after the ``name`` checkpoint and the batch commit that first mentions each.

    ``found`` holds the mentions in added lines, of the batch at least. The batch is the commits after the checkpoint (or all); an id is new when no tag of the
    project has exactly its name; the first mention is the smallest ``commit_seq``.
    """
    batch = commits_since(commits, repo_tags, name)
    unique = restrict_to(dedup_commits(commits), batch)
    m = mentioned_commits(unique, found, "commit_seq")
    tags = unique_tags(repo_tags).select("project_name", F.col("tag_name").alias("reference"))
    fresh = m.join(tags, ["project_name", "reference"], "left_anti")
    first = first_per_group(fresh, ["project_name", "reference"], [F.col("commit_seq").asc(), F.col("hash").asc()])
    return first.select("project_name", "reference", "hash", "commit_seq")


def commit_novelty(batch: DataFrame, firsts: DataFrame) -> DataFrame:
    """Every batch commit with the sorted ids it introduced (empty when none) and their count."""
    introduced = firsts.groupBy(*COMMIT_KEY).agg(F.array_sort(F.collect_set("reference")).alias("new_ids"))
    out = batch.select(*COMMIT_KEY).distinct().join(introduced, COMMIT_KEY, "left")
    out = out.withColumn("new_ids", F.coalesce("new_ids", F.array().cast("array<string>")))
    return out.withColumn("n_new", F.size("new_ids").cast("int"))


def upsert_tags(
    winners: DataFrame,
    repo_tags: DataFrame,
    mode: str = "replace",
    commits: DataFrame | None = None,
) -> DataFrame:
    """Merge batch winners ``(project_name, reference, hash[, author_date])`` into the tag index.

    ``replace`` moves an existing tag of the same name to the winner; ``keep`` never moves an
    existing tag; ``earliest`` moves it only when the winner was authored earlier (ties: smaller
    hash) or the tagged commit is unknown, which makes the index independent of batching. Tags of
    other names are kept. ``source`` is ``batch`` when the hash comes from the batch.
    """
    tags = unique_tags(repo_tags)
    w = winners.select(
        "project_name",
        F.col("reference").alias("tag_name"),
        F.col("hash").alias("batch_hash"),
        *(["author_date"] if "author_date" in winners.columns else []),
    )
    if mode == "replace":
        take_batch = F.col("batch_hash").isNotNull()
    elif mode == "keep":
        take_batch = F.col("batch_hash").isNotNull() & F.col("hash").isNull()
    elif mode == "earliest":
        if commits is None:
            raise ValueError("mode='earliest' needs the commits to date existing tags")
        dated = tags.join(
            dedup_commits(commits).select(*COMMIT_KEY, F.col("author_date").alias("tagged_date"), F.lit(True).alias("known")),
            COMMIT_KEY,
            "left",
        )
        tags = dated
        earlier = (
            F.col("known").isNull()
            | (F.col("author_date").isNotNull() & F.col("tagged_date").isNull())
            | (F.col("author_date") < F.col("tagged_date"))
            | (
                ((F.col("author_date") == F.col("tagged_date")) | (F.col("author_date").isNull() & F.col("tagged_date").isNull()))
                & (F.col("batch_hash") < F.col("hash"))
            )
        )
        take_batch = F.col("batch_hash").isNotNull() & (F.col("hash").isNull() | earlier)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    merged = tags.join(w, ["project_name", "tag_name"], "full_outer")
    return merged.select(
        "project_name",
        "tag_name",
        F.when(take_batch, F.col("batch_hash")).otherwise(F.col("hash")).alias("hash"),
        F.when(take_batch, F.lit("batch")).otherwise(F.lit("kept")).alias("source"),
    )


def advance_checkpoint(batch: DataFrame, repo_tags: DataFrame, commits: DataFrame, name: str = LAST_RUN) -> DataFrame:
    """Each project's checkpoint moved to its newest processed commit.

    Projects with commits or an existing checkpoint get a row. With an empty batch the existing
    hash stays; ``moved`` says whether the hash differs from the existing tag (or there was none).
    """
    newest = batch.groupBy("project_name").agg(F.max_by("hash", "commit_seq").alias("batch_hash"))
    existing = unique_tags(repo_tags).filter(F.col("tag_name") == name).select(
        "project_name", F.col("hash").alias("old_hash")
    )
    projects = commits.select("project_name").union(existing.select("project_name")).distinct()
    out = projects.join(newest, "project_name", "left").join(existing, "project_name", "left")
    hash_ = F.coalesce("batch_hash", "old_hash")
    moved = F.col("old_hash").isNull() | (hash_ != F.col("old_hash"))
    return out.select("project_name", hash_.alias("hash"), F.coalesce(moved, F.lit(False)).alias("moved"))


def moved_checkpoint(tags: DataFrame, batch: DataFrame, name: str = LAST_RUN) -> DataFrame:
    """``tags`` (with ``source``) with each project's ``name`` tag at its newest commit of ``batch``.

    Projects without a commit in the batch keep theirs.
    """
    newest = batch.groupBy("project_name").agg(F.max_by("hash", "commit_seq").alias("hash"))
    newest = newest.select("project_name", F.lit(name).alias("tag_name"), "hash", F.lit("checkpoint").alias("source"))
    return tags.join(newest, ["project_name", "tag_name"], "left_anti").unionByName(newest)
