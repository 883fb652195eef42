"""Jobs over commit exports: mentions, sightings and the first-sighting report.

Each job takes a session and the folder holding the tables and returns a DataFrame; nothing is
collected. The DataFrame-level operators they compose live in ``vulntrail.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulntrail.functions import identifiers
from vulntrail.functions.identifiers import extract_ids, normalize_id, raw_matches, raw_mentions
from vulntrail.functions.paths import reference_dir, repo_id_dir
from vulntrail.operators import commits as commit_ops
from vulntrail.operators import files, firsts, mentions, report
from vulntrail.operators.commits import dedup_commits
from vulntrail.session import new_run_dir
from vulntrail.sources.tables import Tables


def _sightings(t: Tables) -> DataFrame:
    return mentions.mine_sightings(t.commits, t.file_changes, t.branch_commits, t.repo_sources)


def extract_raw_mentions_job(spark: SparkSession, root: str) -> DataFrame:
    """Per commit message, the sorted distinct upper-cased matches; commits without any drop out."""
    c = dedup_commits(Tables(spark, root).commits)
    out = c.select("project_name", "hash", raw_mentions("msg").alias("raw"))
    return out.filter(F.size("raw") > 0)


def extract_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Per commit message, the sorted distinct canonical ids (empty list when none)."""
    c = dedup_commits(Tables(spark, root).commits)
    return c.select("project_name", "hash", extract_ids("msg").alias("ids"))


def normalize_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Canonical form of every distinct upper-cased raw match in messages and added lines."""
    t = Tables(spark, root)
    in_msgs = t.commits.select(F.explode(raw_matches("msg")).alias("raw"))
    lines = t.file_changes.select(F.explode("added").alias("line"))
    in_lines = lines.select(F.explode(raw_matches("line.text")).alias("raw"))
    raws = in_msgs.unionByName(in_lines).select(F.upper("raw").alias("raw")).distinct()
    return raws.select("raw", normalize_id("raw").alias("canonical"))


def message_mentions_job(spark: SparkSession, root: str) -> DataFrame:
    """Ids in commit messages, located at ``COMMIT_MSG``."""
    return mentions.message_mentions(Tables(spark, root).commits)


def added_line_mentions_job(spark: SparkSession, root: str) -> DataFrame:
    """Ids in added lines, located at the changed file."""
    t = Tables(spark, root)
    return mentions.added_line_mentions(t.commits, t.file_changes)


def commit_mentions_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids and locations of each commit."""
    t = Tables(spark, root)
    return mentions.commit_mentions(t.commits, t.file_changes)


def flatten_commits_job(spark: SparkSession, root: str) -> DataFrame:
    """Commits with people flattened and repository path and clone URL attached."""
    t = Tables(spark, root)
    return commit_ops.flatten_commits(t.commits, t.repo_sources)


def with_branches_job(spark: SparkSession, root: str) -> DataFrame:
    """Branches holding each commit and whether the main branch is one of them."""
    t = Tables(spark, root)
    return commit_ops.with_branches(t.commits, t.branch_commits)


def build_sightings_job(spark: SparkSession, root: str) -> DataFrame:
    """Commit fields attached to each distinct id and location (no branch fields)."""
    t = Tables(spark, root)
    return mentions.build_sightings(t.commits, t.file_changes, t.repo_sources)


def sightings_job(spark: SparkSession, root: str) -> DataFrame:
    """The sightings table over all configured repositories, computed without writing."""
    return _sightings(Tables(spark, root))


def add_min_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Per commit, the earlier of author and committer date."""
    return commit_ops.add_min_date(Tables(spark, root).commits)


def shift_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Per commit, dates with their zone offsets added."""
    return commit_ops.shift_dates(Tables(spark, root).commits)


def orphan_file_changes_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """File-change rows whose commit is missing from the commit export, written to a quarantine
    table (under ``out_dir``, or a fresh folder of the checkpoint root) and returned from it."""
    t = Tables(spark, root)
    orphans = commit_ops.orphan_file_changes(t.commits, t.file_changes)
    target = f"{out_dir or new_run_dir(spark, 'orphan_file_changes')}/quarantine"
    orphans.write.mode("errorifexists").parquet(target)
    return spark.read.schema(orphans.schema).parquet(target)


def first_by_author_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Per project and id, the earliest-authored mentioning commit."""
    t = Tables(spark, root)
    return firsts.first_by_author_date(t.commits, t.file_changes)


def first_in_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Per project and id, the first mentioning commit in history order."""
    t = Tables(spark, root)
    return firsts.first_in_history(t.commits, t.file_changes)


def first_per_project_job(spark: SparkSession, root: str) -> DataFrame:
    """Per id and project, the mentioning commit with the earliest date."""
    t = Tables(spark, root)
    return firsts.first_per_project(t.commits, t.file_changes)


def exclude_path_segment_job(spark: SparkSession, root: str) -> DataFrame:
    """Sightings except rows under a ``db`` directory."""
    return report.exclude_path_segment(_sightings(Tables(spark, root)), "db")


def add_reftype_job(spark: SparkSession, root: str) -> DataFrame:
    """Family label of each distinct reference of the sightings."""
    refs = _sightings(Tables(spark, root)).select("reference").distinct()
    return report.add_reftype(refs)


def _consolidated(t: Tables, by_project: bool = False) -> DataFrame:
    """Files are gathered from narrow rows; each commit's message joins them afterwards."""
    rows = _sightings(t).select("reference", "hash", "fpath", "project_name", "author_date", "committer_date")
    messages = dedup_commits(t.commits).select("project_name", "hash", "msg")
    out = report.consolidate_files(rows, by_project).join(messages, ["project_name", "hash"])
    return out.select("reference", "hash", "fpath", "project_name", "author_date", "committer_date", "msg")


def consolidate_files_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per (reference, commit) across projects with its distinct files."""
    return _consolidated(Tables(spark, root))


def _first_report(t: Tables, shift: bool = True) -> DataFrame:
    return report.first_sighting_report(_sightings(t), "db", shift, commit_ops.flatten_commits(t.commits, t.repo_sources))


def first_sighting_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Earliest sighting of each id per project, dates shifted by their offsets."""
    return _first_report(Tables(spark, root))


def first_sighting_report_utc_job(spark: SparkSession, root: str) -> DataFrame:
    """Earliest sighting of each id per project, dates as true UTC instants."""
    return _first_report(Tables(spark, root), shift=False)


def first_cve_sightings_job(spark: SparkSession, root: str) -> DataFrame:
    """The CVE rows of the first-sighting report."""
    return report.filter_reftype(first_sighting_report_job(spark, root), "CVE")


def first_overall_job(spark: SparkSession, root: str) -> DataFrame:
    """Per id, the earliest-authored per-project winner."""
    return report.first_overall(report.first_sightings(_sightings(Tables(spark, root))))


def reference_family_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Per project and id family: distinct ids, commits and sighting rows."""
    return report.reference_family_counts(_sightings(Tables(spark, root)))


def shard_by_repo_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Each repository's directory path derived from its numeric id."""
    sources = Tables(spark, root).repo_sources
    return sources.select("project_name", "repo_id", repo_id_dir("repo_id").alias("dir"))


def reference_dirs(sightings: DataFrame) -> DataFrame:
    """Each distinct reference with its directory path."""
    refs = sightings.select("reference").distinct()
    return refs.select("reference", reference_dir("reference").alias("dir"))


def file_init_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Each path's dates from the first commit in history order that touched it."""
    t = Tables(spark, root)
    return files.file_init_dates(t.commits, t.file_changes)


def with_file_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Commit mentions with the creation dates of the mentioned file."""
    t = Tables(spark, root)
    m = mentions.commit_mentions(t.commits, t.file_changes)
    out = files.with_file_dates(m, files.file_init_dates(t.commits, t.file_changes))
    return out.select("project_name", "hash", "reference", "fpath", "file_author_init_date", "file_committer_init_date")


def shard_by_reference_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Directory path of each distinct reference; the sightings are written laid out by it.

    The layout uses one partition column per directory level (``/`` inside a partition value
    would be escaped). Rows are gathered by directory before the write, and Spark splits a busy one
    such as ``CVE/2021`` by size, so that many tasks write it. Some families have a directory for nearly every
    identifier. So each task puts its own files in place, and the identifiers aren't read back from all of them.
    """
    found = _sightings(Tables(spark, root))
    target = out_dir or new_run_dir(spark, "shard_by_reference")
    levels = F.split(reference_dir("reference"), "/", -1)
    laid_out = found.withColumns(
        {
            "level1": F.element_at(levels, 1),
            "level2": F.when(F.size(levels) > 2, F.element_at(levels, 2)),
            "level3": F.when(F.size(levels) > 3, F.element_at(levels, 3)),
        }
    )
    (
        laid_out.hint("rebalance", "level1", "level2", "level3")
        .write.mode("errorifexists")
        .partitionBy("level1", "level2", "level3")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .parquet(target)
    )
    return reference_dirs(found)


# Reference SQL (DuckDB, tables registered as views under their names) for some of the jobs
# above; the tests compare each job with its statement.

_UNIQUE_COMMITS = """
unique_commits AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY project_name, hash ORDER BY commit_seq) AS rn
    FROM commits) WHERE rn = 1)"""

SHIFT_DATES_SQL = f"""
WITH {_UNIQUE_COMMITS}
SELECT project_name, hash,
       author_date + to_seconds(author_timezone) AS author_date,
       committer_date + to_seconds(committer_timezone) AS committer_date
FROM unique_commits"""

ADD_MIN_DATE_SQL = f"""
WITH {_UNIQUE_COMMITS}
SELECT project_name, hash, least(author_date, committer_date) AS min_date
FROM unique_commits"""

FLATTEN_COMMITS_SQL = f"""
WITH {_UNIQUE_COMMITS}
SELECT c.project_name, c.hash, c.commit_seq, c.msg,
       c.author.name AS author_name, c.author.email AS author_email,
       c.author_date, c.author_timezone,
       c.committer.name AS committer_name, c.committer.email AS committer_email,
       c.committer_date, c.committer_timezone, c.merge, c.parents,
       s.project_path, s.data_source
FROM unique_commits c LEFT JOIN repo_sources s USING (project_name)"""

WITH_BRANCHES_SQL = """
WITH keys AS (SELECT DISTINCT project_name, hash FROM commits),
membership AS (
  SELECT project_name, hash, list_sort(list_distinct(list(branch))) AS branches,
         bool_or(coalesce(is_main, false)) AS in_main_branch
  FROM branch_commits GROUP BY project_name, hash)
SELECT k.project_name, k.hash,
       coalesce(m.branches, []::VARCHAR[]) AS branches,
       coalesce(m.in_main_branch, false) AS in_main_branch
FROM keys k LEFT JOIN membership m USING (project_name, hash)"""

FILE_INIT_DATES_SQL = f"""
WITH {_UNIQUE_COMMITS},
paths AS (
  SELECT project_name, hash, old_path AS path FROM file_changes WHERE old_path IS NOT NULL
  UNION
  SELECT project_name, hash, new_path AS path FROM file_changes WHERE new_path IS NOT NULL),
touched AS (
  SELECT p.project_name, p.path, c.hash, c.commit_seq, c.author_date, c.committer_date,
         row_number() OVER (PARTITION BY p.project_name, p.path ORDER BY c.commit_seq, c.hash) AS rn
  FROM paths p JOIN unique_commits c USING (project_name, hash))
SELECT project_name, path, author_date, committer_date FROM touched WHERE rn = 1"""

SHARD_BY_REPO_ID_SQL = """
SELECT project_name, repo_id,
       array_to_string(list_concat(
         list_slice(regexp_extract_all(CAST(abs(repo_id) AS VARCHAR), '.{1,2}'), 1, 3),
         [CAST(abs(repo_id) AS VARCHAR)]), '/') AS dir
FROM repo_sources"""

ORPHAN_FILE_CHANGES_SQL = """
WITH orphans AS (
  SELECT DISTINCT * FROM file_changes f
  WHERE NOT EXISTS (
    SELECT 1 FROM commits c WHERE c.project_name = f.project_name AND c.hash = f.hash))
SELECT project_name, hash, old_path, new_path, change_type,
       CAST(len(added) AS INTEGER) AS added_lines
FROM orphans"""


def consolidate_files_by_project_job(spark: SparkSession, root: str) -> DataFrame:
    """As ``consolidate_files`` but keyed per project, so forks sharing a commit each keep it."""
    return _consolidated(Tables(spark, root), by_project=True)


# Reference SQL for the identifier queries. DuckDB's regular expressions are RE2, whose \d and \s
# are ASCII-only, so the spellings are written with Unicode classes: \p{Nd} for a digit and the
# explicit set of characters Python treats as white space.
_RE2_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]"
_ID_RE2 = "(?i)" + "|".join(
    s.replace(r"\s", _RE2_SPACE).replace(r"\d", r"\p{Nd}") for s in identifiers.ID_SPELLINGS
)


def canonical_sql(u: str) -> str:
    """SQL for the canonical form of an upper-cased match, from the same table of forms."""
    cases = [f"WHEN starts_with({u}, 'GHSA') THEN replace({u}, '_', '-')"]
    for begins, pattern, form in identifiers.canonical_rewrites(r"\p{Nd}", r"[^\p{Nd}]", "\\"):
        text = f"regexp_replace({u}, '([0-9]+)$', '000\\1')" if begins in identifiers.FOUR_DIGITS else u
        cases.append(f"WHEN starts_with({u}, '{begins}') THEN regexp_replace({text}, '{pattern}', '{form}')")
    return f"CASE {' '.join(cases)} ELSE {u} END"


_UNIQUE_MSGS = f"""
WITH {_UNIQUE_COMMITS.strip()},
raw_msg AS (
  SELECT project_name, hash, upper(unnest(regexp_extract_all(msg, '{_ID_RE2}'))) AS u
  FROM unique_commits)"""

EXTRACT_RAW_MENTIONS_SQL = f"""
WITH {_UNIQUE_COMMITS.strip()}
SELECT project_name, hash,
       list_sort(list_distinct(list_transform(regexp_extract_all(msg, '{_ID_RE2}'), lambda x: upper(x)))) AS raw
FROM unique_commits
WHERE len(regexp_extract_all(coalesce(msg, ''), '{_ID_RE2}')) > 0"""

MESSAGE_MENTIONS_SQL = f"""{_UNIQUE_MSGS}
SELECT DISTINCT project_name, hash, {canonical_sql('u')} AS reference, 'COMMIT_MSG' AS fpath
FROM raw_msg"""

EXTRACT_IDS_SQL = f"""{_UNIQUE_MSGS},
ids AS (SELECT project_name, hash, list_sort(list_distinct(list({canonical_sql('u')}))) AS ids
        FROM raw_msg GROUP BY project_name, hash)
SELECT c.project_name, c.hash, coalesce(i.ids, []::VARCHAR[]) AS ids
FROM unique_commits c LEFT JOIN ids i USING (project_name, hash)"""

_LINE_HITS = f"""
lines AS (SELECT project_name, hash, new_path AS fpath, unnest(added).text AS text FROM file_changes),
raw_line AS (
  SELECT project_name, hash, fpath, upper(unnest(regexp_extract_all(text, '{_ID_RE2}'))) AS u
  FROM lines)"""

ADDED_LINE_MENTIONS_SQL = f"""
WITH {_LINE_HITS.strip()}
SELECT DISTINCT project_name, hash, {canonical_sql('u')} AS reference, fpath
FROM raw_line r
WHERE EXISTS (SELECT 1 FROM commits c WHERE c.project_name = r.project_name AND c.hash = r.hash)"""

COMMIT_MENTIONS_SQL = f"""{_UNIQUE_MSGS},
{_LINE_HITS.strip()}
SELECT DISTINCT project_name, hash, {canonical_sql('u')} AS reference, 'COMMIT_MSG' AS fpath FROM raw_msg
UNION
SELECT DISTINCT r.project_name, r.hash, {canonical_sql('r.u')} AS reference, r.fpath
FROM raw_line r JOIN unique_commits c USING (project_name, hash)"""

NORMALIZE_IDS_SQL = f"""
WITH {_LINE_HITS.strip()},
raws AS (
  SELECT upper(unnest(regexp_extract_all(msg, '{_ID_RE2}'))) AS u FROM commits
  UNION
  SELECT u FROM raw_line)
SELECT DISTINCT u AS raw, {canonical_sql('u')} AS canonical FROM raws"""

_MENTIONS = f"""{_UNIQUE_MSGS},
{_LINE_HITS.strip()},
mentions AS (
  SELECT DISTINCT project_name, hash, {canonical_sql('u')} AS reference, 'COMMIT_MSG' AS fpath FROM raw_msg
  UNION
  SELECT DISTINCT r.project_name, r.hash, {canonical_sql('r.u')} AS reference, r.fpath
  FROM raw_line r JOIN unique_commits c USING (project_name, hash))"""


def _first_sql(order: str, columns: str, extra: str = "", keys: str = "project_name, reference") -> str:
    return f"""{_MENTIONS},
dated AS (
  SELECT DISTINCT m.project_name, m.reference, m.hash, c.commit_seq, c.author_date,
         least(c.author_date, c.committer_date) AS min_date
  FROM mentions m JOIN unique_commits c USING (project_name, hash){extra}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn FROM dated)
SELECT {columns} FROM ranked WHERE rn = 1"""


FIRST_BY_AUTHOR_DATE_SQL = _first_sql(
    "author_date ASC NULLS LAST, hash", "project_name, reference, hash, author_date"
)
FIRST_IN_HISTORY_SQL = _first_sql("commit_seq, hash", "project_name, reference, hash, commit_seq")
FIRST_PER_PROJECT_SQL = _first_sql(
    "min_date ASC NULLS LAST, hash", "reference, project_name, hash, min_date", keys="reference, project_name"
)

NEW_REFERENCES_SQL = f"""{_MENTIONS},
tags AS (SELECT DISTINCT project_name, tag_name FROM repo_tags),
fresh AS (
  SELECT DISTINCT m.project_name, m.reference, m.hash, m.fpath FROM mentions m
  WHERE NOT EXISTS (SELECT 1 FROM tags t WHERE t.project_name = m.project_name AND t.tag_name = m.reference))
SELECT project_name, reference, count(*) AS mentions FROM fresh GROUP BY project_name, reference"""

TAG_FIRST_MENTIONS_SQL = f"""{_MENTIONS},
keys AS (SELECT project_name, hash, min(commit_seq) AS commit_seq FROM commits GROUP BY 1, 2),
marks AS (
  SELECT DISTINCT t.project_name, k.commit_seq AS checkpoint_seq
  FROM (SELECT DISTINCT project_name, tag_name, hash FROM repo_tags) t
  LEFT JOIN keys k ON k.project_name = t.project_name AND k.hash = t.hash
  WHERE t.tag_name = 'simple_driller'),
batch AS (
  SELECT k.project_name, k.hash, k.commit_seq FROM keys k LEFT JOIN marks m USING (project_name)
  WHERE m.checkpoint_seq IS NULL OR k.commit_seq > m.checkpoint_seq),
tags AS (SELECT DISTINCT project_name, tag_name FROM repo_tags),
fresh AS (
  SELECT DISTINCT m.project_name, m.reference, m.hash, b.commit_seq
  FROM mentions m JOIN batch b USING (project_name, hash)
  WHERE NOT EXISTS (SELECT 1 FROM tags t WHERE t.project_name = m.project_name AND t.tag_name = m.reference)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY project_name, reference ORDER BY commit_seq, hash) AS rn FROM fresh)
SELECT project_name, reference, hash, commit_seq FROM ranked WHERE rn = 1"""

COMMIT_NOVELTY_SQL = TAG_FIRST_MENTIONS_SQL.replace(
    "SELECT project_name, reference, hash, commit_seq FROM ranked WHERE rn = 1",
    """, firsts AS (SELECT project_name, reference, hash FROM ranked WHERE rn = 1),
introduced AS (
  SELECT project_name, hash, list_sort(list(reference)) AS new_ids FROM firsts GROUP BY project_name, hash)
SELECT b.project_name, b.hash, coalesce(i.new_ids, []::VARCHAR[]) AS new_ids,
       CAST(len(coalesce(i.new_ids, []::VARCHAR[])) AS INTEGER) AS n_new
FROM batch b LEFT JOIN introduced i USING (project_name, hash)""",
)

WITH_FILE_DATES_SQL = f"""{_MENTIONS},
paths AS (
  SELECT project_name, hash, old_path AS path FROM file_changes WHERE old_path IS NOT NULL
  UNION
  SELECT project_name, hash, new_path AS path FROM file_changes WHERE new_path IS NOT NULL),
touched AS (
  SELECT p.project_name, p.path, c.author_date, c.committer_date,
         row_number() OVER (PARTITION BY p.project_name, p.path ORDER BY c.commit_seq, c.hash) AS rn
  FROM paths p JOIN unique_commits c USING (project_name, hash)),
init AS (SELECT project_name, path, author_date, committer_date FROM touched WHERE rn = 1)
SELECT m.project_name, m.hash, m.reference, m.fpath,
       i.author_date AS file_author_init_date, i.committer_date AS file_committer_init_date
FROM mentions m LEFT JOIN init i ON i.project_name = m.project_name AND i.path = m.fpath"""

_WINNERS = """
winners AS (
  SELECT project_name, reference AS tag_name, hash AS batch_hash FROM (
    SELECT *, row_number() OVER (PARTITION BY project_name, reference ORDER BY author_date ASC NULLS LAST, hash) AS rn
    FROM dated) WHERE rn = 1),
tags AS (SELECT project_name, tag_name, any_value(hash) AS hash FROM repo_tags GROUP BY 1, 2)"""

FIRST_SEEN_TAGS_SQL = f"""{_MENTIONS},
dated AS (
  SELECT DISTINCT m.project_name, m.reference, m.hash, c.author_date
  FROM mentions m JOIN unique_commits c USING (project_name, hash)),
{_WINNERS.strip()}
SELECT project_name, tag_name, batch_hash AS hash, 'batch' AS source FROM winners
UNION ALL
SELECT t.project_name, t.tag_name, t.hash, 'kept' AS source FROM tags t
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.project_name = t.project_name AND w.tag_name = t.tag_name)"""

UPSERT_TAGS_KEEP_SQL = f"""{_MENTIONS},
keys AS (SELECT project_name, hash, min(commit_seq) AS commit_seq FROM commits GROUP BY 1, 2),
marks AS (
  SELECT DISTINCT t.project_name, k.commit_seq AS checkpoint_seq
  FROM (SELECT DISTINCT project_name, tag_name, hash FROM repo_tags) t
  LEFT JOIN keys k ON k.project_name = t.project_name AND k.hash = t.hash
  WHERE t.tag_name = 'last_run'),
batch AS (
  SELECT k.project_name, k.hash FROM keys k LEFT JOIN marks m USING (project_name)
  WHERE m.checkpoint_seq IS NULL OR k.commit_seq > m.checkpoint_seq),
dated AS (
  SELECT DISTINCT m.project_name, m.reference, m.hash, c.author_date
  FROM mentions m JOIN unique_commits c USING (project_name, hash) JOIN batch b USING (project_name, hash)),
{_WINNERS.strip()}
SELECT coalesce(t.project_name, w.project_name) AS project_name, coalesce(t.tag_name, w.tag_name) AS tag_name,
       coalesce(t.hash, w.batch_hash) AS hash, CASE WHEN t.hash IS NULL THEN 'batch' ELSE 'kept' END AS source
FROM tags t FULL OUTER JOIN winners w ON t.project_name = w.project_name AND t.tag_name = w.tag_name"""

_REFTYPE_SQL = "upper(regexp_extract(reference, '[\\p{L}\\p{N}_'']+'))"

ADD_REFTYPE_SQL = f"""{_MENTIONS}
SELECT DISTINCT reference, {_REFTYPE_SQL} AS reftype FROM mentions"""

REFERENCE_FAMILY_COUNTS_SQL = f"""{_MENTIONS}
SELECT project_name, {_REFTYPE_SQL} AS reftype, count(DISTINCT reference) AS ids,
       count(DISTINCT hash) AS commits, count(*) AS rows
FROM mentions GROUP BY 1, 2"""

_SIGHTINGS = f"""{_MENTIONS},
flat AS (
  SELECT c.project_name, c.hash, c.msg, c.author_date, c.author_timezone, c.committer_date,
         c.committer_timezone, c.merge, c.parents, s.project_path, s.data_source,
         c.author.name AS author_name, c.author.email AS author_email,
         c.committer.name AS committer_name, c.committer.email AS committer_email
  FROM unique_commits c LEFT JOIN repo_sources s USING (project_name)),
membership AS (
  SELECT project_name, hash, list_sort(list_distinct(list(branch))) AS branches,
         bool_or(coalesce(is_main, false)) AS in_main_branch
  FROM branch_commits GROUP BY project_name, hash),
sightings AS (
  SELECT m.project_name, m.hash, m.reference, m.fpath, f.msg, f.author_date, f.author_timezone,
         f.committer_date, f.committer_timezone, coalesce(b.branches, []::VARCHAR[]) AS branches,
         coalesce(b.in_main_branch, false) AS in_main_branch, f.merge, f.parents, f.project_path,
         f.data_source, f.author_name, f.author_email, f.committer_name, f.committer_email
  FROM mentions m JOIN flat f USING (project_name, hash) LEFT JOIN membership b USING (project_name, hash))"""

SIGHTINGS_SQL = f"""{_SIGHTINGS}
SELECT * FROM sightings"""

BUILD_SIGHTINGS_SQL = f"""{_SIGHTINGS}
SELECT project_name, hash, reference, fpath, msg, author_name, author_email, author_date,
       author_timezone, committer_name, committer_email, committer_date, committer_timezone, merge,
       parents, project_path, data_source
FROM sightings"""

EXCLUDE_PATH_SEGMENT_SQL = f"""{_SIGHTINGS}
SELECT * FROM sightings WHERE NOT coalesce(list_contains(string_split(fpath, '/'), 'db'), false)"""

ORDER_SIGHTINGS_EXPORT_SQL = f"""{_SIGHTINGS}
SELECT project_name, hash, reference, fpath,
       row_number() OVER (ORDER BY author_date ASC NULLS LAST, reference, hash, project_name, fpath ASC NULLS LAST) AS pos
FROM sightings"""

CONSOLIDATE_FILES_SQL = f"""{_SIGHTINGS},
grouped AS (
  SELECT *, list_sort(list_distinct(list(fpath) OVER (PARTITION BY reference, hash))) AS paths,
         row_number() OVER (PARTITION BY reference, hash ORDER BY project_name ASC NULLS LAST, fpath ASC NULLS LAST) AS rn
  FROM sightings)
SELECT reference, hash, paths AS fpath, project_name, author_date, committer_date, msg FROM grouped WHERE rn = 1"""


def _report_sql(shift: bool) -> str:
    a = "author_date + to_seconds(author_timezone)" if shift else "author_date"
    c = "committer_date + to_seconds(committer_timezone)" if shift else "committer_date"
    return f"""{_SIGHTINGS},
kept AS (SELECT * FROM sightings WHERE NOT coalesce(list_contains(string_split(fpath, '/'), 'db'), false)),
dated AS (
  SELECT reference, project_name, data_source, hash, msg, author_name, author_email, committer_name,
         committer_email, fpath, {a} AS author_date, {c} AS committer_date FROM kept),
labelled AS (
  SELECT *, least(author_date, committer_date) AS min_date, {_REFTYPE_SQL} AS reftype FROM dated),
grouped AS (
  SELECT *, list_sort(list_distinct(list(fpath) OVER (PARTITION BY reference, hash))) AS paths,
         row_number() OVER (PARTITION BY reference, hash ORDER BY project_name ASC NULLS LAST, fpath ASC NULLS LAST) AS rn
  FROM labelled),
consolidated AS (SELECT * FROM grouped WHERE rn = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY reference, project_name ORDER BY min_date ASC NULLS LAST, hash) AS pick
  FROM consolidated),
report AS (
  SELECT reference, min_date, reftype, paths AS fpath, project_name, data_source, hash, msg,
         author_name, author_email, author_date, committer_name, committer_email, committer_date
  FROM ranked WHERE pick = 1)"""


FIRST_SIGHTING_REPORT_SQL = _report_sql(True) + "\nSELECT * FROM report"
FIRST_SIGHTING_REPORT_UTC_SQL = _report_sql(False) + "\nSELECT * FROM report"
FIRST_CVE_SIGHTINGS_SQL = _report_sql(True) + "\nSELECT * FROM report WHERE reftype = 'CVE'"
FIRST_OVERALL_SQL = _report_sql(True) + """,
overall AS (
  SELECT *, row_number() OVER (PARTITION BY reference ORDER BY author_date ASC NULLS LAST, hash, project_name) AS o
  FROM report)
SELECT reference, project_name, hash, author_date, min_date FROM overall WHERE o = 1"""

CONSOLIDATE_FILES_BY_PROJECT_SQL = CONSOLIDATE_FILES_SQL.replace(
    "PARTITION BY reference, hash)", "PARTITION BY reference, hash, project_name)"
).replace("PARTITION BY reference, hash ORDER BY", "PARTITION BY reference, hash, project_name ORDER BY")

EXPORT_SIGHTINGS_JSON_SQL = f"""{_SIGHTINGS}
SELECT * REPLACE (date_trunc('second', author_date) AS author_date,
                  date_trunc('second', committer_date) AS committer_date)
FROM sightings"""

EXPORT_FIRST_SIGHTINGS_CSV_SQL = _report_sql(True) + """
SELECT * REPLACE (date_trunc('second', min_date) AS min_date, date_trunc('second', author_date) AS author_date,
                  date_trunc('second', committer_date) AS committer_date)
FROM report"""

MERGE_HISTORY_SQL = f"""{_SIGHTINGS},
keys AS (SELECT project_name, hash, min(commit_seq) AS commit_seq FROM commits GROUP BY 1, 2),
marks AS (
  SELECT DISTINCT t.project_name, k.commit_seq AS checkpoint_seq
  FROM (SELECT DISTINCT project_name, tag_name, hash FROM repo_tags) t
  LEFT JOIN keys k ON k.project_name = t.project_name AND k.hash = t.hash
  WHERE t.tag_name = 'last_run'),
batch AS (
  SELECT k.project_name, k.hash FROM keys k LEFT JOIN marks m USING (project_name)
  WHERE m.checkpoint_seq IS NULL OR k.commit_seq > m.checkpoint_seq)
SELECT s.* REPLACE (CASE WHEN b.hash IS NULL THEN []::VARCHAR[] ELSE s.branches END AS branches)
FROM sightings s LEFT JOIN batch b USING (project_name, hash)"""

UPSERT_TAGS_EARLIEST_SQL = f"""{_MENTIONS},
keys AS (SELECT project_name, hash, min(commit_seq) AS commit_seq FROM commits GROUP BY 1, 2),
marks AS (
  SELECT DISTINCT t.project_name, k.commit_seq AS checkpoint_seq
  FROM (SELECT DISTINCT project_name, tag_name, hash FROM repo_tags) t
  LEFT JOIN keys k ON k.project_name = t.project_name AND k.hash = t.hash
  WHERE t.tag_name = 'last_run'),
batch AS (
  SELECT k.project_name, k.hash FROM keys k LEFT JOIN marks m USING (project_name)
  WHERE m.checkpoint_seq IS NULL OR k.commit_seq > m.checkpoint_seq),
dated AS (
  SELECT DISTINCT m.project_name, m.reference, m.hash, c.author_date
  FROM mentions m JOIN unique_commits c USING (project_name, hash) JOIN batch b USING (project_name, hash)),
winners AS (
  SELECT project_name, reference AS tag_name, hash AS batch_hash, author_date AS batch_date FROM (
    SELECT *, row_number() OVER (PARTITION BY project_name, reference ORDER BY author_date ASC NULLS LAST, hash) AS rn
    FROM dated) WHERE rn = 1),
tags AS (SELECT project_name, tag_name, any_value(hash) AS hash FROM repo_tags GROUP BY 1, 2),
tagged AS (
  SELECT t.*, c.author_date AS tagged_date, c.hash IS NOT NULL AS known
  FROM tags t LEFT JOIN unique_commits c USING (project_name, hash)),
merged AS (
  SELECT coalesce(t.project_name, w.project_name) AS project_name, coalesce(t.tag_name, w.tag_name) AS tag_name,
         t.hash, t.tagged_date, coalesce(t.known, false) AS known, w.batch_hash, w.batch_date
  FROM tagged t FULL OUTER JOIN winners w ON t.project_name = w.project_name AND t.tag_name = w.tag_name),
decided AS (
  SELECT *, batch_hash IS NOT NULL AND (
      hash IS NULL OR NOT known
      OR (batch_date IS NOT NULL AND tagged_date IS NULL)
      OR batch_date < tagged_date
      OR ((batch_date = tagged_date OR (batch_date IS NULL AND tagged_date IS NULL)) AND batch_hash < hash)
    ) AS take
  FROM merged)
SELECT project_name, tag_name, CASE WHEN take THEN batch_hash ELSE hash END AS hash,
       CASE WHEN take THEN 'batch' ELSE 'kept' END AS source
FROM decided"""

REACHABLE_SINCE_CHECKPOINT_SQL = """
WITH RECURSIVE keys AS (SELECT project_name, hash, min(commit_seq) AS commit_seq FROM commits GROUP BY 1, 2),
edges AS (
  SELECT DISTINCT c.project_name, c.hash AS child, c.parent
  FROM (SELECT project_name, hash, unnest(parents) AS parent FROM commits) c
  JOIN keys p ON p.project_name = c.project_name AND p.hash = c.parent) ,
heads AS (SELECT project_name, arg_max(hash, commit_seq) AS hash FROM keys GROUP BY 1),
marks AS (
  SELECT DISTINCT t.project_name, t.hash FROM repo_tags t JOIN keys k ON k.project_name = t.project_name AND k.hash = t.hash
  WHERE t.tag_name = 'last_run'),
from_head(project_name, hash) AS (
  SELECT project_name, hash FROM heads
  UNION
  SELECT e.project_name, e.parent FROM from_head r JOIN edges e ON e.project_name = r.project_name AND e.child = r.hash),
from_mark(project_name, hash) AS (
  SELECT project_name, hash FROM marks
  UNION
  SELECT e.project_name, e.parent FROM from_mark r JOIN edges e ON e.project_name = r.project_name AND e.child = r.hash)
SELECT h.project_name, h.hash, k.commit_seq
FROM from_head h JOIN keys k USING (project_name, hash)
WHERE NOT EXISTS (SELECT 1 FROM from_mark m WHERE m.project_name = h.project_name AND m.hash = h.hash)"""

SHARD_BY_REFERENCE_SQL = f"""{_SIGHTINGS},
refs AS (SELECT DISTINCT reference, string_split(reference, '-') AS parts FROM sightings),
cut AS (
  SELECT reference, parts,
         CASE WHEN parts[1] = 'CNVD' AND list_position(parts, 'C') > 0
              THEN list_concat(parts[1:list_position(parts, 'C') - 1], parts[list_position(parts, 'C') + 1:])
              ELSE parts END AS kept
  FROM refs)
SELECT reference,
  CASE
    WHEN starts_with(reference, 'VU#') THEN
      CASE WHEN regexp_matches(reference, '^VU#\\p{{Nd}}{{2}}')
           THEN 'VU/' || regexp_extract(reference, '^VU#(\\p{{Nd}}{{2}})', 1) || '/' || reference END
    WHEN len(parts) > 2 THEN array_to_string(list_concat(kept[1:len(kept) - 1], [reference]), '/')
    WHEN len(parts) = 2 THEN
      CASE WHEN regexp_matches(reference, '^[A-Za-z]+\\p{{Nd}}+-\\p{{Nd}}+')
             THEN regexp_extract(reference, '^([A-Za-z]+)', 1) || '/' || regexp_extract(reference, '^[A-Za-z]+(\\p{{Nd}}+)', 1) || '/' || reference
           WHEN regexp_matches(reference, '^[A-Za-z]+-\\p{{Nd}}')
             THEN regexp_extract(reference, '^([A-Za-z]+)', 1) || '/' || regexp_extract(reference, '^[A-Za-z]+-(\\p{{Nd}}\\p{{Nd}}?)', 1) || '/' || reference
      END
  END AS dir
FROM cut"""
