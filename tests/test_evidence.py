"""Text log exports, the id crosswalk and the evidence report, on small inputs with answers worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from history import branches_df, changes_df, commits_df, sources_df
from vulntrail.operators.files import with_file_dates
from vulntrail.operators.modules import reference_crosswalk
from vulntrail.plans import evidence
from vulntrail.sources.tables import SCHEMAS

# Records made up for the test, as git writes them after each marker.
HASH = "b" * 40
HEADER = f'{HASH},Dev, One,2020-01-01T02:00:00+02:00,2020-01-03T00:00:00Z,"fix, ""it"""\r'
PATCH = "diff --git a/a b.txt b/a b.txt\n--- /dev/null\n+++ b/a b.txt\t\n@@ -0,0 +1,2 @@\n+cve_2020_1111\n+PEALENS|not a record"


def _export(spark, folder, records):
    text = "\n".join("PEALENS|" + r for r in records)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(folder)
    return f"{folder}/part-*"


def _modules(spark, rows):
    data = [{"module_key": k, "disclosure_date": d, "references": refs} for k, d, refs in rows]
    return spark.createDataFrame(data, SCHEMAS["modules"])


MODULES = [
    ("m1", "2019-05-01", ["cve-2020-1111", "CVE-2020-1111", "EDB-9", "BID-77", None]),
    ("m2", "2018-05-01", ["CVE-2020-1111", "CVE-2020-2222", "edb-9"]),
    ("m3", None, None),
    ("m4", None, ["OSVDB-5"]),
]


def test_crosswalk(spark):
    rows = {(r.cve, r.other_id): (r.modules, r.cves) for r in reference_crosswalk(_modules(spark, MODULES)).collect()}
    assert rows == {
        ("CVE-2020-1111", "EDB-9"): (2, 2), ("CVE-2020-2222", "EDB-9"): (1, 2), ("CVE-2020-1111", "BID-77"): (1, 1)
    }


def test_evidence_of_each_id(spark, scratch):
    log = f'{HASH},Dev,2020-03-01T00:00:00Z,2020-03-02T00:00:00Z,"s"\n\n{PATCH}'
    tables = {
        "commits": commits_df(spark), "file_changes": changes_df(spark), "repo_sources": sources_df(spark), "branch_commits": branches_df(spark),
        "modules": _modules(spark, MODULES), "log_records": spark.createDataFrame([(1, "gamma", "gamma/1.log", log)], SCHEMAS["log_records"]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    rows = {r.reference: r for r in evidence.vulnerability_evidence_job(spark, scratch).collect()}
    assert set(rows) == {"CVE-2020-1111", "CVE-2020-2222", "BID-77", "OSVDB-5", "MS08-067"}
    r = rows["CVE-2020-1111"]  # in a1, a2 (authored on 5 January), a4, b1 and the text log
    assert (r.projects, r.commits, r.modules, r.disclosure_date) == (["alpha", "beta", "gamma"], 5, 2, dt.datetime(2018, 5, 1))
    assert (r.first_seen.strftime("%m-%d"), r.last_seen.strftime("%m-%d")) == ("01-05", "03-01")
    r = rows["OSVDB-5"]
    assert (r.projects, r.commits, r.first_seen, r.modules, r.disclosure_date) == ([], 0, None, 1, None)


def test_messages_have_no_file_dates(spark):
    day = dt.datetime(2020, 1, 1)
    mentions = spark.createDataFrame([("p", "h1", "COMMIT_MSG"), ("p", "h1", "a"), ("p", "h2", "b")], "project_name string, hash string, fpath string")
    dates = spark.createDataFrame([("p", "a", day, day), ("p", "COMMIT_MSG", day, day)], "project_name string, path string, author_date timestamp, committer_date timestamp")
    found = with_file_dates(mentions, dates).filter(F.col("file_author_init_date").isNotNull()).collect()
    assert [(r.hash, r.fpath) for r in found] == [("h1", "a")]
