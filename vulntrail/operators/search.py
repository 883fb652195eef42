"""Searches of commit messages and added lines for a caller's pattern, and for ids that no spelling recognises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulntrail.functions.identifiers import ID_PATTERN
from vulntrail.operators.commits import COMMIT_KEY, dedup_commits
from vulntrail.operators.mentions import MESSAGE_LOCATION

# Families whose ids are looked for, by how they begin.
FAMILIES = "CVE VU EUVD GSD BID OSVDB ICSA UVI MS ZDI GPZ ZSL CNVD CNNVD GHSA".split()

# A recognised id in a text becomes its first character, this mark and its last character.
_MARK = r"\x00"
_RECOGNISED = r"(?=([\s\S]))" + ID_PATTERN + r"(?<=([\s\S]))"
_RUN = "A-Za-z0-9_#-"
_CANDIDATE = f"(?i)(?<![{_MARK}{_RUN}])(?:{'|'.join(FAMILIES)})(?![A-Za-z])[{_RUN}]*+(?!{_MARK})"


def searched_texts(commits: DataFrame, file_changes: DataFrame) -> DataFrame:
    """Every text that may mention something: ``project_name, hash, fpath, line_no, text``.

    These are whole messages, without line number, and added lines. Lines of unknown commits are among
    them; a join with the commits has to follow.
    """
    messages = dedup_commits(commits).select(*COMMIT_KEY, F.lit(MESSAGE_LOCATION).alias("fpath"), F.lit(None).cast("int").alias("line_no"), F.col("msg").alias("text"))
    lines = file_changes.select(*COMMIT_KEY, F.col("new_path").alias("fpath"), F.explode("added").alias("line"))
    return messages.unionByName(lines.select(*COMMIT_KEY, "fpath", "line.line_no", "line.text"))


def search_history(commits: DataFrame, file_changes: DataFrame, pattern: str) -> DataFrame:
    """Each distinct match of a Java regular expression, in any case, with its commit, file and line.

    A message is searched as a whole, so a match may span lines; its line is the one in which it starts.
    An added line has its own number and text. ``pattern`` must match at least one character. Only
    texts with a match leave the scan.
    """
    regex = F.lit(f"(?i){pattern}")
    found = searched_texts(commits, file_changes).select("*", F.posexplode(F.regexp_extract_all("text", regex, 0)).alias("nth", "match"))
    rest = F.element_at(F.split("text", regex, F.col("nth") + 2), -1)  # what follows the match
    before = F.left("text", F.length("text") - F.length(rest) - F.length("match"))
    line_in_message = F.length(before) - F.length(F.replace(before, F.lit("\n"), F.lit(""))) + 1
    in_message = F.col("line_no").isNull() & (F.col("fpath") == MESSAGE_LOCATION)
    placed = found.withColumns({
        "line_no": F.when(in_message, line_in_message).otherwise(F.col("line_no")).cast("int"),
        "line": F.when(in_message, F.get(F.split("text", "\n"), line_in_message - 1)).otherwise(F.col("text")),
    })
    distinct = placed.select(*COMMIT_KEY, "fpath", "line_no", "line", "match").distinct()
    return distinct.join(dedup_commits(commits).select(*COMMIT_KEY, "author_date"), COMMIT_KEY)


def missed_candidates(text: Column) -> Column:
    """Words of a text that look like an id of a known family but share no character with a recognised id."""
    marked = F.regexp_replace(text, _RECOGNISED, "$1\x00$2")
    return F.filter(F.regexp_extract_all(marked, F.lit(_CANDIDATE), 0), lambda word: word.rlike("[0-9]"))


def missed_identifiers(commits: DataFrame, file_changes: DataFrame) -> DataFrame:
    """Each distinct missed candidate, upper-cased, with its family and in how many projects and commits it is missed."""
    texts = searched_texts(commits, file_changes)
    found = texts.select(*COMMIT_KEY, F.explode(F.transform(missed_candidates(F.col("text")), F.upper)).alias("candidate")).distinct()
    known = found.join(commits.select(*COMMIT_KEY).distinct(), COMMIT_KEY, "left_semi")
    counted = known.groupBy("candidate").agg(F.count_distinct("project_name").alias("projects"), F.count_distinct("hash").alias("commits"))
    return counted.select("candidate", F.regexp_extract("candidate", "^[A-Z]+", 0).alias("family"), "projects", "commits")
