import datetime as dt

from pyspark.sql import functions as F

from vulntrail.operators import logs, modules
from vulntrail.sources.tables import SCHEMAS

CATALOGUE = [
    ("one", "One", "exploit/one", "exploit", 300, "2013-01-03", "2021-04-01 14:17:28 +0000", "/modules/one.rb",
     "  Reads\n   files. ", ["CVE-2012-1000", "URL-http://www.securityfocus.com/bid/77", "EDB-9"]),
    ("two", "Two", "auxiliary/two", "auxiliary", None, None, "2017-07-24 06:26:21 +0000", "/modules/two.rb",
     "Scans.", ["cve-2012-2000"]),
    ("three", "Three", "post/three", "post", None, None, "2020-01-01 00:00:00 +0000", "/modules/three.rb",
     "None.", []),
    ("four", "Four", "post/four", "post", None, "not a date", "2021-04-02 01:00:00 +0200", "/modules/four.rb",
     None, None),
]


def _modules(spark):
    return spark.createDataFrame(CATALOGUE, SCHEMAS["modules"])


def test_expand_and_dedup(spark):
    m = _modules(spark)
    expanded = modules.expand_references(m)
    assert expanded.count() == 7
    report = modules.module_reference_report(m)
    rows = report.collect()
    assert len(rows) == 6
    one = sorted(r.reference for r in rows if r.path == "/modules/one.rb")
    assert one == ["BID-77", "CVE-2012-1000", "EDB-9", "URL-http://www.securityfocus.com/bid/77"]
    assert {r.description for r in rows if r.path == "/modules/one.rb"} == {"Reads files."}
    two = sorted(r.reference for r in rows if r.path == "/modules/two.rb")
    assert two == ["CVE-2012-2000", "cve-2012-2000"]


def test_clean_modules_dates(spark):
    cleaned = {r.module_key: r for r in modules.clean_modules(_modules(spark)).collect()}
    assert cleaned["one"].disclosure_date == dt.datetime(2013, 1, 3)
    assert cleaned["four"].disclosure_date is None
    assert cleaned["four"].mod_time == dt.datetime(2021, 4, 1, 23, 0)
    assert cleaned["four"].description is None
    assert cleaned["one"].source == "metasploit_framework_db"


def test_prefix_and_recency(spark):
    report = modules.module_reference_report(_modules(spark))
    assert modules.filter_id_prefix(report).count() == 3
    recent = modules.recent_cve_modules(_modules(spark), "2021-04-02", "UTC", 1)
    assert [r.reference for r in recent.collect()] == ["CVE-2012-1000"]
    assert modules.recent_window(report, "2021-04-02", "UTC", 0).count() == report.count()


def test_extract_custom(spark):
    m = spark.createDataFrame(
        [("a", "A", "x/a", "x", None, None, "2020-01-01 00:00:00 +0000", "/a", "", ["edb-9", "EDB-9", "URL-x"]),
         ("b", "B", "x/b", "x", None, None, "2020-01-01 00:00:00 +0000", "/b", "", ["URL-x"])],
        SCHEMAS["modules"],
    )
    out = modules.extract_module_matches(m, "EDB-[0-9]+", F.upper, "edb").collect()
    assert [(r.module_key, r.edb) for r in out] == [("a", ["EDB-9"])]


# Records of a raw log export, made up for the tests.
RECORD_OK = (
    'abc123,Doe, Jane,2020-01-10T10:00:00+02:00,2020-01-10T11:00:00+02:00,"Fix, CVE-2020-1"\n\n'
    "diff --git a/my dir/x.rb b/my dir/x.rb\n"
    "index 1..2 100644\n"
    "--- a/my dir/x.rb\n"
    "+++ b/my dir/x.rb\n"
    "@@ -1,2 +1,3 @@\n"
    " context\n"
    "+  CVE-2020-1111 and cve_2020_1111\n"
    "+CVE-2020-1111\n"
    "diff --git a/y.txt b/y.txt\n"
    "--- a/y.txt\n"
    "+++ b/y.txt\n"
    "@@ -1 +1 @@\n"
    "+BID-7\n"
)
RECORD_BAD = "no header here\n\n+++ b/z\n+CVE-2020-2"
RECORD_OLDER = (
    "def456,Someone,2019-01-01T00:00:00Z,2019-01-01T00:00:00Z,\"Add\"\r\n\r\n"
    "diff --git a/y.txt b/y.txt\r\n--- /dev/null\r\n+++ b/y.txt\r\n@@ -0,0 +1 @@\r\n+hello\r\n"
)


def _records(spark):
    rows = [(1, "p", "p/export_1.log", RECORD_OK), (2, "p", "p/export_1.log", RECORD_BAD), (3, "p", "p/export_1.log", RECORD_OLDER)]
    return spark.createDataFrame(rows, SCHEMAS["log_records"])


def test_log_mentions_first_file_and_duplicates(spark):
    rows = logs.log_mentions(_records(spark)).collect()
    got = sorted((r.record_id, r.fpath, r.vul_id) for r in rows)
    assert got == [
        (1, "my dir/x.rb", "BID-7"),
        (1, "my dir/x.rb", "CVE-2020-1111"),
        (1, "my dir/x.rb", "CVE-2020-1111"),
        (1, "my dir/x.rb", "CVE-2020-1111"),
    ]
    header = [r for r in rows][0]
    assert header.committer_name == "Doe, Jane"
    assert header.subject == "Fix, CVE-2020-1"
    assert header.author_date == dt.datetime(2020, 1, 10, 8, 0)


def test_log_mentions_per_file(spark):
    rows = logs.log_mentions(_records(spark), per_file=True).collect()
    got = sorted((r.fpath, r.vul_id) for r in rows)
    assert ("y.txt", "BID-7") in got and ("my dir/x.rb", "BID-7") not in got


def test_file_init_dates_log_picks_earliest_record(spark):
    dates = {r.path: r for r in logs.file_init_dates_log(_records(spark)).collect()}
    assert dates["y.txt"].author_date == dt.datetime(2019, 1, 1)
    assert dates["my dir/x.rb"].committer_date == dt.datetime(2020, 1, 10, 9, 0)
    assert "/dev/null" not in dates
    bad = logs.invalid_log_records(_records(spark)).collect()
    assert [r.record_id for r in bad] == [2]
