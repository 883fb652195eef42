"""Mentions in raw ``git log --all --patch`` text records, and file creation dates from them.

A record's first line is ``hash,committer name,author date,committer date,"subject"``; it is split
at the two ISO-8601 dates, so names and subjects may hold commas. The patch follows. All parsing
is per record with array and regex expressions, so records are never shuffled as text; only the
narrow (project, path, dates) rows are grouped to find each file's first record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulntrail.functions.dates import parse_iso_instant
from vulntrail.functions.identifiers import WHITESPACE, normalize_id, raw_matches
from vulntrail.operators.common import first_per_group

_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:?\d{2})"
# Header line: hash, committer name (may hold commas), author date, committer date, subject.
HEADER_PATTERN = r"(?s)^([^,]*),(.*?),(" + _ISO + r"),(" + _ISO + r"),(.*)$"
_STRIP = r"(?U)^" + WHITESPACE + "+|" + WHITESPACE + "+$"

LOG_COLUMNS = [
    "record_id", "commit_hash", "committer_name", "author_date", "committer_date", "subject",
]


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _STRIP, "")


def parse_log_headers(records: DataFrame) -> DataFrame:
    """Records with their header fields; ``header_ok`` is false when the first line is not valid.

    Adds ``commit_hash``, ``committer_name``, ``author_date``, ``committer_date`` (instants),
    ``subject`` (outer quotes removed) and ``lines`` (the body split on newlines).
    """
    lines = F.split(F.col("body"), "\n", -1)
    first = _strip(F.element_at(lines, 1))

    def part(i: int) -> Column:
        return F.regexp_extract(first, HEADER_PATTERN, i)

    author_date = parse_iso_instant(part(3))
    committer_date = parse_iso_instant(part(4))
    matched = F.coalesce(first.rlike(HEADER_PATTERN), F.lit(False))
    return records.withColumns(
        {
            "lines": lines,
            "header_ok": matched & author_date.isNotNull() & committer_date.isNotNull(),
            "commit_hash": part(1),
            "committer_name": part(2),
            "author_date": author_date,
            "committer_date": committer_date,
            "subject": F.regexp_replace(part(5), r'(?s)^"(.*)"$', "$1"),
        }
    )


def invalid_log_records(records: DataFrame) -> DataFrame:
    """Records set aside because their first line is not a valid header, with the reason."""
    parsed = parse_log_headers(records)
    return parsed.filter(~F.col("header_ok")).select(
        "record_id", "project_name", "export_file", F.lit("invalid header").alias("reason")
    )


def _kept_lines(parsed: DataFrame) -> DataFrame:
    """Valid records with ``kept``: body lines after the header, stripped, starting with ``+``."""
    after_header = F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1)))
    kept = F.filter(F.transform(after_header, _strip), lambda x: x.startswith("+"))
    return parsed.filter("header_ok").withColumn("kept", kept).drop("lines", "body")


def _header_path(header: Column) -> Column:
    """Path named by a ``+++ `` header line, without a leading ``b/``."""
    return F.regexp_replace(header, r"^\+\+\+ (?:b/)?", "")


def _line_hits(df: DataFrame, line: str) -> DataFrame:
    """One row per line and distinct upper-cased raw match, with its canonical form."""
    hits = df.withColumn("raw", F.explode(F.array_distinct(F.transform(raw_matches(line), F.upper))))
    return hits.withColumn("vul_id", normalize_id("raw")).drop("raw", line)


def log_mentions(records: DataFrame, per_file: bool = False) -> DataFrame:
    """Ids in the ``+`` lines of valid log records (the message is not scanned).

    Each kept line gives one row per distinct upper-cased raw match, so an id repeats across lines
    and across spellings of one line. By default every mention is credited to the record's first
    file, and a record whose first kept line is not a ``+++ `` header gives nothing. With
    ``per_file`` a line is credited to the nearest ``+++ `` header at or above it, and lines
    before any header are dropped.
    """
    kept = _kept_lines(parse_log_headers(records))
    if not per_file:
        first = F.try_element_at("kept", F.lit(1))
        valid = kept.filter(first.startswith("+++ ")).withColumn("fpath", _header_path(first))
        lines = valid.withColumn("line", F.explode("kept")).drop("kept")
        return _line_hits(lines, "line")
    joined = F.array_join("kept", "\n")
    sections = kept.withColumn("section", F.explode(F.split(joined, r"\n(?=\+\+\+ )", -1))).drop("kept")
    sections = sections.filter(F.col("section").startswith("+++ "))
    section_lines = F.split("section", "\n", -1)
    with_path = sections.withColumn("fpath", _header_path(F.element_at(section_lines, 1)))
    lines = with_path.withColumn("line", F.explode(section_lines)).drop("section")
    return _line_hits(lines, "line")


def file_init_dates_log(records: DataFrame) -> DataFrame:
    """For each path in valid log records, the dates of the chronologically first record touching it.

    A record touches a path when a ``--- a/`` or ``+++ b/`` header of one of its file sections
    (the part of a section before its first hunk) names it; ``/dev/null`` is never a path. The
    first record has the earliest committer date, then author date, then the largest record id
    (the export lists newest first).
    """
    parsed = parse_log_headers(records).filter("header_ok")
    sections = F.split(F.col("body"), r"\n(?=diff --git )", -1)
    heads = F.transform(
        F.slice(sections, 2, F.greatest(F.size(sections), F.lit(1))),
        lambda s: F.regexp_extract(s, r"(?s)^(.*?)(?:\n@@ |$)", 1),
    )
    paths = F.flatten(
        F.transform(heads, lambda h: F.regexp_extract_all(h, F.lit(r"(?md)^(?:--- a/|\+\+\+ b/)(.*?)\t?\r?$"), 1))
    )
    touched = parsed.select(
        "project_name", "record_id", "author_date", "committer_date", F.explode(F.array_distinct(paths)).alias("path")
    )
    first = first_per_group(
        touched,
        ["project_name", "path"],
        [
            F.col("committer_date").asc_nulls_last(),
            F.col("author_date").asc_nulls_last(),
            F.col("record_id").desc(),
        ],
    )
    return first.select("project_name", "path", "author_date", "committer_date")


def log_mention_report(records: DataFrame, per_file: bool = False) -> DataFrame:
    """Log mentions with header fields and the creation dates of the credited file."""
    m = log_mentions(records, per_file)
    dates = file_init_dates_log(records).select(
        "project_name",
        F.col("path").alias("fpath"),
        F.col("author_date").alias("file_author_init_date"),
        F.col("committer_date").alias("file_committer_init_date"),
    )
    out = m.join(dates, ["project_name", "fpath"], "left")
    return out.select(
        *LOG_COLUMNS,
        "fpath",
        "file_author_init_date",
        "file_committer_init_date",
        F.col("project_name").alias("origin"),
        "vul_id",
    )
