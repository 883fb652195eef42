"""A five-commit, two-project history built in the tests, with its changed lines.

Commit ``a2`` is rebased: it comes after ``a1`` in history but was authored before it. Names and
emails are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from vulntrail.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def ts(month: int, day: int, hour: int) -> dt.datetime:
    return dt.datetime(2020, month, day, hour, 0, tzinfo=UTC)


PERSON = {"name": "Dev, One", "email": "dev@example.test"}

COMMITS = [
    ("alpha", 1, "a1", "Add module for cve_2020_1111", ts(1, 10, 10), ts(1, 10, 10), 0, []),
    ("alpha", 2, "a2", "Backport", ts(1, 5, 12), ts(1, 11, 12), -7200, ["a1"]),
    ("alpha", 3, "a3", "Tidy up", ts(1, 12, 9), ts(1, 12, 9), 0, ["a2"]),
    ("alpha", 4, "a4", "MS08-067 and CVE-2020-1111", ts(2, 1, 8), ts(2, 1, 8), 0, ["a3"]),
    ("beta", 1, "b1", "Import", ts(1, 7, 0), ts(1, 6, 23), 18000, []),
]

CHANGES = [
    ("alpha", "a1", "modules/x.rb", "added", ["['CVE', '2020-1111'],", "# CVE-2020-1111 again"]),
    ("alpha", "a2", "db/index.json", "added", ["BID-77"]),
    ("alpha", "a2", "modules/x.rb", "added", ["CVE-2020-1111"]),
    ("alpha", "a3", "modules/x.rb", "deleted", ["# CVE-2020-1111 again"]),
    ("beta", "b1", "exploits/1.txt", "added", ["CVE : 2020-1111"]),
]


def commits_df(spark, rows=COMMITS):
    data = [
        (p, seq, h, msg, PERSON, ad, tz, PERSON, cd, tz, len(parents) > 1, parents)
        for p, seq, h, msg, ad, cd, tz, parents in rows
    ]
    return spark.createDataFrame(data, SCHEMAS["commits"])


def changes_df(spark, rows=CHANGES):
    data = []
    for p, h, path, kind, lines in rows:
        numbered = [{"line_no": i + 1, "text": t} for i, t in enumerate(lines)]
        added = numbered if kind == "added" else []
        deleted = numbered if kind == "deleted" else []
        data.append((p, h, path, path, "MODIFY", added, deleted, len(deleted)))
    return spark.createDataFrame(data, SCHEMAS["file_changes"])


def sources_df(spark):
    rows = [("alpha", 1, "./alpha", "https://forge.example.test/alpha.git", "main", "vul_alpha"),
            ("beta", 22, "./beta/", None, "master", "vul_beta")]
    return spark.createDataFrame(rows, SCHEMAS["repo_sources"])


def branches_df(spark):
    rows = [("alpha", "main", True, "a1"), ("alpha", "main", True, "a1"), ("alpha", "dev", False, "a2"),
            ("alpha", "main", True, "a4"), ("beta", "master", True, "b1")]
    return spark.createDataFrame(rows, SCHEMAS["branch_commits"])


def tags_df(spark, rows=()):
    return spark.createDataFrame(list(rows), SCHEMAS["repo_tags"])
