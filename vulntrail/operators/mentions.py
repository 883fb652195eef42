"""Where identifiers are mentioned: commit messages and added lines, and the sightings table.

A mention is ``(project_name, hash, reference, fpath)``. Messages are located at ``COMMIT_MSG``;
an added line at its change's ``new_path``. Deleted lines are never scanned.

Plan shape: the identifier regex sits directly inside ``explode`` (one evaluation per text), the
canonical form is computed after the explode (so it stays in generated code), and patch text is
dropped before any shuffle: only the narrow mention rows are shuffled for the distinct and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulntrail.functions.identifiers import extract_ids, normalize_id, raw_matches
from vulntrail.operators.commits import (
    COMMIT_KEY,
    attach_branches,
    branch_membership,
    dedup_commits,
    flatten_commits,
)
from vulntrail.operators.common import near_keys_of
from vulntrail.sources.tables import SIGHTINGS_COLUMNS

MESSAGE_LOCATION = "COMMIT_MSG"


def message_hits(commits: DataFrame) -> DataFrame:
    """Canonical ids in each (already deduplicated) commit's whole message; may repeat."""
    raw = commits.select(*COMMIT_KEY, F.explode(raw_matches("msg")).alias("raw"))
    return raw.select(
        *COMMIT_KEY, normalize_id("raw").alias("reference"), F.lit(MESSAGE_LOCATION).alias("fpath")
    )


def line_hits(file_changes: DataFrame) -> DataFrame:
    """Canonical ids in each added line, located at the change's new path; may repeat."""
    lines = file_changes.select(*COMMIT_KEY, F.col("new_path").alias("fpath"), F.explode("added").alias("line"))
    raw = lines.select(*COMMIT_KEY, "fpath", F.explode(raw_matches("line.text")).alias("raw"))
    return raw.select(*COMMIT_KEY, normalize_id("raw").alias("reference"), "fpath")


def changes_to_search(file_changes: DataFrame, commits: DataFrame) -> DataFrame:
    """The file changes of ``commits`` and a few others, for a search of one batch; patch text isn't shuffled."""
    return near_keys_of(file_changes, commits, COMMIT_KEY)


def message_mentions(commits: DataFrame) -> DataFrame:
    """One row per distinct (commit, id) found in the message; a match may span lines."""
    return message_hits(dedup_commits(commits)).distinct()


def added_line_mentions(commits: DataFrame, file_changes: DataFrame) -> DataFrame:
    """One row per distinct (commit, id, file) found within single added lines.

    Changes whose commit is missing from ``commits`` are ignored (semi-join on the commit key,
    after the mentions have been reduced to narrow rows).
    """
    hits = line_hits(file_changes).distinct()
    keys = commits.select(*COMMIT_KEY).distinct()
    return hits.join(keys, COMMIT_KEY, "left_semi")


def commit_mentions(commits: DataFrame, file_changes: DataFrame) -> DataFrame:
    """Distinct ids and locations of each commit: message and added-line mentions together."""
    unique = dedup_commits(commits)
    hits = message_hits(unique).unionByName(line_hits(file_changes)).distinct()
    return hits.join(unique.select(*COMMIT_KEY), COMMIT_KEY, "left_semi")


def _message_rows(flat: DataFrame) -> DataFrame:
    """One row per commit and distinct id of its message, carrying every commit field."""
    ids = F.array_distinct(F.transform(raw_matches("msg"), normalize_id))
    return flat.withColumn("reference", F.explode(ids)).withColumn("fpath", F.lit(MESSAGE_LOCATION))


def _line_rows(flat: DataFrame, found: DataFrame) -> DataFrame:
    """Distinct mentions in added lines joined to their commit's fields; orphan changes drop out.

    A changed file literally named like the message location, mentioning an id the message also
    has, would repeat that message row; the per-row check after the join removes it.
    """
    hits = found.select(*COMMIT_KEY, "reference", "fpath").distinct()
    joined = hits.join(flat, COMMIT_KEY, "inner")
    repeats_message = (F.col("fpath") == MESSAGE_LOCATION) & F.array_contains(extract_ids("msg"), F.col("reference"))
    return joined.filter(~F.coalesce(repeats_message, F.lit(False)))


def _sightings_from(flat: DataFrame, found: DataFrame) -> DataFrame:
    """Message rows and line rows over one frame of flattened commits.

    Both sides read the same deduplicated commits, so Spark shuffles the commit table once; the
    message rows need no join at all, and only narrow line mentions are shuffled to meet them.
    """
    cols = ["project_name", "hash", "reference", "fpath"] + [c for c in flat.columns if c not in COMMIT_KEY]
    # The join below implies non-null keys on its commit side; stating it for both sides keeps the
    # two commit subplans identical, so adaptive execution reuses one shuffle of the commits.
    flat = flat.filter(F.col("project_name").isNotNull() & F.col("hash").isNotNull())
    return _message_rows(flat).select(*cols).unionByName(_line_rows(flat, found).select(*cols))


def build_sightings(commits: DataFrame, file_changes: DataFrame, sources: DataFrame) -> DataFrame:
    """Commit fields attached to each distinct id and location; commits without ids drop out."""
    flat = flatten_commits(commits, sources).drop("commit_seq")
    return _sightings_from(flat, line_hits(file_changes))


def mine_sightings(
    commits: DataFrame,
    file_changes: DataFrame,
    branch_commits: DataFrame,
    sources: DataFrame,
) -> DataFrame:
    """The sightings table: one row per commit, id and location with commit, branch and repo fields."""
    return sightings_of(commits, line_hits(file_changes), branch_commits, sources)


def sightings_of(commits: DataFrame, found: DataFrame, branch_commits: DataFrame, sources: DataFrame) -> DataFrame:
    """The sightings of ``commits`` from their messages and what was ``found`` in added lines (rows of ``line_hits``).

    Branch membership is attached to the deduplicated commits first (both keyed on the commit), so
    the message rows and the line rows come from one commit frame with one shuffle of commits.
    """
    flat = attach_branches(flatten_commits(commits, sources).drop("commit_seq"), branch_membership(branch_commits))
    return _sightings_from(flat, found).select(*SIGHTINGS_COLUMNS)
