"""Mining runs that write their results: the full run, the incremental rerun and the tagging run.

Every write goes to a fresh version of a table under the run's state folder; checkpoints are
written last, so a run that stops before moving them replays into the same result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulntrail.operators import tags as tag_ops
from vulntrail.operators.commits import dedup_commits
from vulntrail.operators.common import first_per_group
from vulntrail.operators.firsts import first_by_author_date, mentioned_commits
from vulntrail.operators.history import merge_history
from vulntrail.operators.mentions import changes_to_search, commit_mentions, line_hits, sightings_of
from vulntrail.session import new_run_dir
from vulntrail.sources.exports import write_csv, write_json_records
from vulntrail.sources.mention_store import MentionStore
from vulntrail.sources.tables import SIGHTINGS_COLUMNS, SIGHTINGS_SCHEMA, Tables
from vulntrail.sources.versioned import VersionedTable

def export_order() -> list:
    """Total order of sightings exports: author date (nulls last), reference, then tie-breaks."""
    return [
        F.col("author_date").asc_nulls_last(),
        F.col("reference").asc(),
        F.col("hash").asc(),
        F.col("project_name").asc(),
        F.col("fpath").asc_nulls_last(),
    ]


def known_mentions(t: Tables, state_dir: str) -> MentionStore:
    """The ids in added lines, as runs store them. Export files that none has searched yet are searched now."""
    store = MentionStore(t.spark, f"{state_dir}/mentions")
    store.add_new_files(t.file_changes, t.commits)
    return store


def _sightings_over(t: Tables, commits: DataFrame, found: DataFrame) -> DataFrame:
    return sightings_of(commits, found, t.branch_commits, t.repo_sources)


def _batch_lines(t: Tables, batch: DataFrame) -> DataFrame:
    """The ids in added lines of one batch, for jobs that keep no state."""
    return line_hits(changes_to_search(t.file_changes, batch))


def winners_from_sightings(sightings: DataFrame) -> DataFrame:
    """Per project and id, the earliest-authored commit among sightings (ties: smallest hash)."""
    per_commit = sightings.select("project_name", "reference", "hash", "author_date")
    first = first_per_group(
        per_commit, ["project_name", "reference"], [F.col("author_date").asc_nulls_last(), F.col("hash").asc()]
    )
    return first


def export_sightings(sightings: DataFrame, out_dir: str) -> None:
    """JSON and CSV exports ordered by author date, then reference; the rows are sorted once for both."""
    ordered = sightings.orderBy(*export_order()).persist(StorageLevel.DISK_ONLY)
    write_json_records(ordered, f"{out_dir}/json", compression="gzip")
    write_csv(ordered, f"{out_dir}/csv", compression="gzip")
    ordered.unpersist()


TAGS_SCHEMA = "project_name string, tag_name string, hash string, source string"


def stored_tags(spark: SparkSession, state_dir: str) -> VersionedTable:
    """The tag index, checkpoints included, that runs leave in their state folder."""
    return VersionedTable(spark, f"{state_dir}/tags")


def known_tags(t: Tables, state_dir: str) -> DataFrame:
    """The tags that the last run left; before the first run, those of the repositories."""
    table = stored_tags(t.spark, state_dir)
    return table.read(TAGS_SCHEMA).drop("source") if table.exists() else t.repo_tags


def _finish_run(t: Tables, state_dir: str, written: VersionedTable, winners: DataFrame, batch: DataFrame, tags: DataFrame) -> None:
    """Export the written sightings, then store the tags with the moved checkpoints, which ends the run."""
    export_sightings(written.read(SIGHTINGS_SCHEMA), f"{state_dir}/exports/v{written.current_version():06d}")
    stored_tags(t.spark, state_dir).write(tag_ops.moved_checkpoint(tag_ops.upsert_tags(winners, tags, "replace"), batch))


def run_mining(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """Full mining run over all configured repositories.

    Writes the sightings table (a new version), its JSON and CSV exports, and last the tag index
    with each project's ``last_run`` checkpoint. Returns the written sightings read back.
    """
    t = Tables(spark, root)
    tags = known_tags(t, state_dir)
    table = VersionedTable(spark, f"{state_dir}/sightings")
    table.write(_sightings_over(t, t.commits, known_mentions(t, state_dir).read()))
    written = table.read(SIGHTINGS_SCHEMA)
    _finish_run(t, state_dir, table, winners_from_sightings(written), tag_ops.commits_since(t.commits, tags, tag_ops.LAST_RUN), tags)
    return written


def run_incremental(
    spark: SparkSession, root: str, state_dir: str, history: VersionedTable | None = None
) -> DataFrame:
    """Rerun after a stop: mine commits after each ``last_run`` and merge them into history.

    Tags and checkpoints are those that the last run stored, at first those of ``repo_tags``. The
    merged table is written as a new version (the stored one is never overwritten in place) and
    exported. Then the batch's ids are tagged and ``last_run`` moves to each project's newest
    processed commit. A run without new commits writes nothing. Returns the current table.
    """
    t = Tables(spark, root)
    table = history or VersionedTable(spark, f"{state_dir}/sightings")
    tags = known_tags(t, state_dir)
    batch = tag_ops.commits_since(t.commits, tags, tag_ops.LAST_RUN)
    if table.exists() and stored_tags(spark, state_dir).exists() and batch.isEmpty():
        return table.read(SIGHTINGS_SCHEMA)
    mined = VersionedTable(spark, f"{state_dir}/batches")
    found = known_mentions(t, state_dir).read(after=tag_ops.checkpoint_positions(t.commits, tags, tag_ops.LAST_RUN))
    mined.write(_sightings_over(t, tag_ops.restrict_to(t.commits, batch), found))
    new = mined.read(SIGHTINGS_SCHEMA)
    stored = table.read(SIGHTINGS_SCHEMA) if table.exists() else spark.createDataFrame([], SIGHTINGS_SCHEMA)
    table.write(merge_history(stored, new))
    _finish_run(t, state_dir, table, winners_from_sightings(new), batch, tags)
    return table.read(SIGHTINGS_SCHEMA)


def incremental_run_tags_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """The tag index and checkpoints that an incremental run leaves for the next one."""
    state = state_dir or new_run_dir(spark, "incremental")
    mine_sightings_incremental_job(spark, root, state)
    return stored_tags(spark, state).read(TAGS_SCHEMA)


def mine_sightings_incremental_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Stored history of the commits up to each checkpoint, then an incremental run on top.

    The history is first built from the commits a previous run would have processed (those not
    after ``last_run``) and stored; the incremental run then mines the rest and merges.
    """
    t = Tables(spark, root)
    state = state_dir or new_run_dir(spark, "incremental")
    table = VersionedTable(spark, f"{state}/sightings")
    if not table.exists():
        batch = tag_ops.commits_since(t.commits, t.repo_tags, tag_ops.LAST_RUN)
        earlier = t.commits.join(batch.select("project_name", "hash"), ["project_name", "hash"], "left_anti")
        table.write(_sightings_over(t, earlier, known_mentions(t, state).read()))
    return run_incremental(spark, root, state, table)


def mine_sightings_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Full mining run into a fresh state folder; returns the sightings table it wrote."""
    return run_mining(spark, root, state_dir or new_run_dir(spark, "mining"))


def merge_history_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """History of all commits (branches emptied) merged with the batch after ``last_run``.

    The history is stored as a version of the sightings table; the merge is written as the next
    version and becomes current only after that write; the merged table is returned from it.
    """
    t = Tables(spark, root)
    state = state_dir or new_run_dir(spark, "merge_history")
    table, mentions = VersionedTable(spark, f"{state}/sightings"), known_mentions(t, state)
    history = _sightings_over(t, t.commits, mentions.read()).withColumn("branches", F.array().cast("array<string>"))
    table.write(history.select(*SIGHTINGS_COLUMNS))
    batch = tag_ops.commits_since(t.commits, t.repo_tags, tag_ops.LAST_RUN)
    found = mentions.read(after=tag_ops.checkpoint_positions(t.commits, t.repo_tags, tag_ops.LAST_RUN))
    new = _sightings_over(t, tag_ops.restrict_to(t.commits, batch), found)
    table.write(merge_history(table.read(SIGHTINGS_SCHEMA), new).select(*SIGHTINGS_COLUMNS))
    return table.read(SIGHTINGS_SCHEMA)


def commits_since_job(spark: SparkSession, root: str) -> DataFrame:
    """Commits each project has not processed yet (after ``last_run``)."""
    t = Tables(spark, root)
    return tag_ops.commits_since(t.commits, t.repo_tags, tag_ops.LAST_RUN)


def new_references_job(spark: SparkSession, root: str) -> DataFrame:
    """Ids mentioned but not yet tags of their project, with mention counts."""
    t = Tables(spark, root)
    return tag_ops.new_references(commit_mentions(t.commits, t.file_changes), t.repo_tags)


def tag_first_mentions_job(spark: SparkSession, root: str) -> DataFrame:
    """New ids after each ``simple_driller`` checkpoint and their first commit in history order."""
    t = Tables(spark, root)
    batch = tag_ops.commits_since(t.commits, t.repo_tags, tag_ops.SIMPLE_DRILLER)
    return tag_ops.tag_first_mentions(t.commits, _batch_lines(t, batch), t.repo_tags, tag_ops.SIMPLE_DRILLER)


def run_tagging(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """History-order tagging run: list new ids, then add their tags and move ``simple_driller``.

    It starts from the tags that the last run stored. Existing tags never move. Returns the new ids
    with their first commits.
    """
    t = Tables(spark, root)
    tags = known_tags(t, state_dir)
    listed = VersionedTable(spark, f"{state_dir}/new_ids")
    found = known_mentions(t, state_dir).read(after=tag_ops.checkpoint_positions(t.commits, tags, tag_ops.SIMPLE_DRILLER))
    listed.write(tag_ops.tag_first_mentions(t.commits, found, tags, tag_ops.SIMPLE_DRILLER))
    batch = tag_ops.commits_since(t.commits, tags, tag_ops.SIMPLE_DRILLER)
    merged = tag_ops.upsert_tags(listed.read(), tags, "keep")
    stored_tags(spark, state_dir).write(tag_ops.moved_checkpoint(merged, batch, tag_ops.SIMPLE_DRILLER))
    return listed.read()


def tag_first_mentions_run_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Tagging run into a fresh state folder; returns the new ids it listed."""
    return run_tagging(spark, root, state_dir or new_run_dir(spark, "tagging"))


def commit_novelty_job(spark: SparkSession, root: str) -> DataFrame:
    """Every commit of the tagging batch with the ids it introduced."""
    t = Tables(spark, root)
    batch = tag_ops.commits_since(t.commits, t.repo_tags, tag_ops.SIMPLE_DRILLER)
    return tag_ops.commit_novelty(batch, tag_first_mentions_job(spark, root))


def first_seen_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """Tag index after a full run: each id's tag at its earliest-authored commit (replace mode)."""
    t = Tables(spark, root)
    winners = first_by_author_date(t.commits, t.file_changes)
    return tag_ops.upsert_tags(winners, t.repo_tags, "replace")


def _batch_winners(t: Tables) -> DataFrame:
    batch = tag_ops.commits_since(t.commits, t.repo_tags, tag_ops.LAST_RUN)
    unique = tag_ops.restrict_to(dedup_commits(t.commits), batch)
    m = mentioned_commits(unique, _batch_lines(t, batch), "author_date")
    return first_per_group(
        m, ["project_name", "reference"], [F.col("author_date").asc_nulls_last(), F.col("hash").asc()]
    )


def upsert_tags_keep_job(spark: SparkSession, root: str) -> DataFrame:
    """Tags for ids of the batch after ``last_run`` that have none; existing tags never move."""
    t = Tables(spark, root)
    return tag_ops.upsert_tags(_batch_winners(t), t.repo_tags, "keep")


def upsert_tags_earliest_job(spark: SparkSession, root: str) -> DataFrame:
    """Tags moved to the earliest-authored commit seen so far, independent of batching."""
    t = Tables(spark, root)
    return tag_ops.upsert_tags(_batch_winners(t), t.repo_tags, "earliest", t.commits)


def advance_checkpoint_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Each project's ``last_run`` moved to its newest commit after the current checkpoint, as stored."""
    t = Tables(spark, root)
    batch = tag_ops.commits_since(t.commits, t.repo_tags, tag_ops.LAST_RUN)
    table = VersionedTable(spark, f"{state_dir or new_run_dir(spark, 'checkpoints')}/checkpoints")
    table.write(tag_ops.advance_checkpoint(batch, t.repo_tags, t.commits))
    return table.read()


# Reference SQL (DuckDB, tables registered as views under their names); the tests compare the
# jobs above with these statements.

_CHECKPOINT_CTES = """
keys AS (SELECT project_name, hash, min(commit_seq) AS commit_seq FROM commits GROUP BY 1, 2),
tags AS (SELECT DISTINCT project_name, tag_name, hash FROM repo_tags),
marks AS (
  SELECT t.project_name, t.hash AS old_hash, k.commit_seq AS checkpoint_seq
  FROM tags t LEFT JOIN keys k ON k.project_name = t.project_name AND k.hash = t.hash
  WHERE t.tag_name = 'last_run'),
batch AS (
  SELECT k.project_name, k.hash, k.commit_seq FROM keys k LEFT JOIN marks m USING (project_name)
  WHERE m.checkpoint_seq IS NULL OR k.commit_seq > m.checkpoint_seq)"""

COMMITS_SINCE_SQL = f"""
WITH {_CHECKPOINT_CTES}
SELECT project_name, hash, commit_seq FROM batch"""

ADVANCE_CHECKPOINT_SQL = f"""
WITH {_CHECKPOINT_CTES},
newest AS (SELECT project_name, arg_max(hash, commit_seq) AS batch_hash FROM batch GROUP BY 1),
projects AS (SELECT project_name FROM commits UNION SELECT project_name FROM marks)
SELECT p.project_name, coalesce(n.batch_hash, m.old_hash) AS hash,
       coalesce(m.old_hash IS NULL OR coalesce(n.batch_hash, m.old_hash) <> m.old_hash, false) AS moved
FROM projects p LEFT JOIN newest n USING (project_name) LEFT JOIN marks m USING (project_name)"""
