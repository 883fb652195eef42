"""Jobs over raw log export records: mentions, file creation dates and the mention report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulntrail.operators import logs
from vulntrail.plans.sightings import _ID_RE2, canonical_sql
from vulntrail.session import new_run_dir
from vulntrail.sources.exports import write_json_records
from vulntrail.sources.tables import Tables


def log_mentions_job(spark: SparkSession, root: str) -> DataFrame:
    """Ids in the ``+`` lines of each valid record, credited to the record's first file."""
    m = logs.log_mentions(Tables(spark, root).log_records)
    return m.select("record_id", "commit_hash", "fpath", "vul_id")


def file_init_dates_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Each path's dates from the chronologically first record that touches it."""
    return logs.file_init_dates_log(Tables(spark, root).log_records)


def log_mention_report_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mentions in log records with file creation dates; invalid records are set aside.

    Writes the set-aside records and the report as JSON records under ``out_dir`` (a fresh folder
    under the checkpoint root by default) and returns the report rows.
    """
    records = Tables(spark, root).log_records
    target = out_dir or new_run_dir(spark, "log_mention_report")
    logs.invalid_log_records(records).write.mode("errorifexists").parquet(f"{target}/set_aside")
    report = logs.log_mention_report(records)
    write_json_records(report, f"{target}/report")
    return report


def log_mention_report_per_file_job(spark: SparkSession, root: str) -> DataFrame:
    """As the mention report, each line credited to the file whose patch section holds it."""
    return logs.log_mention_report(Tables(spark, root).log_records, per_file=True)


# Reference SQL (DuckDB, tables registered as views under their names) for the jobs above.
_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]"
_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:?\d{2})"
_HEADER = r"^([^,]*),(.*?),(" + _ISO + r"),(" + _ISO + r"),(.*)$"

_RECORDS = rf"""
records AS (
  SELECT record_id, project_name, body, string_split(body, chr(10)) AS lines,
         regexp_replace(string_split(body, chr(10))[1], '^{_SPACE}+|{_SPACE}+$', '', 'g') AS first
  FROM log_records),
valid AS (
  SELECT record_id, project_name, body, lines,
         regexp_extract(first, '{_HEADER}', 1) AS commit_hash,
         regexp_extract(first, '{_HEADER}', 2) AS committer_name,
         CAST(regexp_extract(first, '{_HEADER}', 3) AS TIMESTAMPTZ) AS author_date,
         CAST(regexp_extract(first, '{_HEADER}', 4) AS TIMESTAMPTZ) AS committer_date,
         regexp_replace(regexp_extract(first, '{_HEADER}', 5), '^"(.*)"$', '\1', 's') AS subject
  FROM records WHERE regexp_matches(first, '{_HEADER}')),
numbered AS (
  SELECT v.*, generate_subscripts(v.lines, 1) AS pos FROM valid v),
kept AS (
  SELECT record_id, project_name, commit_hash, committer_name, author_date, committer_date, subject, pos,
         regexp_replace(lines[pos], '^{_SPACE}+|{_SPACE}+$', '', 'g') AS line
  FROM numbered WHERE pos > 1),
plus AS (SELECT * FROM kept WHERE starts_with(line, '+')),
firsts AS (
  SELECT record_id, arg_min(line, pos) AS first_kept FROM plus GROUP BY record_id),
touched AS (
  SELECT v.project_name, v.record_id, v.author_date, v.committer_date,
         unnest(list_distinct(flatten(list_transform(
           list_slice(string_split(v.body, chr(10) || 'diff --git '), 2, 1000000),
           lambda s: regexp_extract_all(string_split(s, chr(10) || '@@ ')[1], '(?m)^(?:--- a/|\+\+\+ b/)(.*?)\r?$', 1))))) AS path
  FROM valid v),
init AS (
  SELECT project_name, path, author_date, committer_date FROM (
    SELECT *, row_number() OVER (PARTITION BY project_name, path
                                 ORDER BY committer_date ASC NULLS LAST, author_date ASC NULLS LAST, record_id DESC) AS rn
    FROM touched) WHERE rn = 1)"""


def _hits(source: str) -> str:
    return f"""
hits AS (
  SELECT h.*, upper(unnest(list_distinct(list_transform(regexp_extract_all(h.line, '{_ID_RE2}'), lambda x: upper(x))))) AS u
  FROM {source} h)"""


_FIRST_FILE = rf"""WITH {_RECORDS.strip()},
credited AS (
  SELECT p.*, regexp_replace(f.first_kept, '^\+\+\+ (b/)?', '') AS fpath
  FROM plus p JOIN firsts f USING (record_id) WHERE starts_with(f.first_kept, '+++ ')),
{_hits('credited').strip()}"""

_PER_FILE = rf"""WITH {_RECORDS.strip()},
marked AS (
  SELECT p.*, last_value(CASE WHEN starts_with(line, '+++ ') THEN regexp_replace(line, '^\+\+\+ (b/)?', '') END IGNORE NULLS)
           OVER (PARTITION BY record_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fpath
  FROM plus p),
credited AS (SELECT * FROM marked WHERE fpath IS NOT NULL),
{_hits('credited').strip()}"""

LOG_MENTIONS_SQL = _FIRST_FILE + f"""
SELECT record_id, commit_hash, fpath, {canonical_sql('u')} AS vul_id FROM hits"""

FILE_INIT_DATES_LOG_SQL = f"""WITH {_RECORDS.strip()}
SELECT project_name, path, author_date, committer_date FROM init"""


def _report(base: str) -> str:
    return base + f"""
SELECT h.record_id, h.commit_hash, h.committer_name, h.author_date, h.committer_date, h.subject, h.fpath,
       i.author_date AS file_author_init_date, i.committer_date AS file_committer_init_date,
       h.project_name AS origin, {canonical_sql('h.u')} AS vul_id
FROM hits h LEFT JOIN init i ON i.project_name = h.project_name AND i.path = h.fpath"""


LOG_MENTION_REPORT_SQL = _report(_FIRST_FILE)
LOG_MENTION_REPORT_PER_FILE_SQL = _report(_PER_FILE)
