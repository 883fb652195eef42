"""Runs that continue from what the last run stored, and text as git writes it."""

import gzip
import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vulntrail.operators.history import merge_history
from vulntrail.operators.logs import file_init_dates_log
from vulntrail.operators.mentions import changes_to_search, line_hits
from vulntrail.operators.tags import checkpoint_positions, commits_since
from vulntrail.plans import evidence, exports, incremental
from vulntrail.plans.sightings import sightings_job
from vulntrail.sources.exports import scan_sightings
from vulntrail.sources.mention_store import MentionStore
from vulntrail.sources.tables import SCHEMAS, SIGHTINGS_COLUMNS, SIGHTINGS_SCHEMA, Tables


def _rows(df):
    return sorted(map(str, df.collect()))


def test_second_incremental_run_finds_nothing_new(spark, sf001, scratch):
    first = _rows(incremental.mine_sightings_incremental_job(spark, sf001, scratch))
    tags = incremental.stored_tags(spark, scratch)
    version, stored = tags.current_version(), _rows(tags.read())
    assert any("checkpoint" in r for r in stored)
    assert spark.read.text(f"{scratch}/exports/*/json").count() == len(first)
    assert {p.suffix for kind in ("json", "csv") for p in Path(scratch).glob(f"exports/*/{kind}/part-*")} == {".gz"}
    assert _rows(incremental.mine_sightings_incremental_job(spark, sf001, scratch)) == first
    assert (tags.current_version(), _rows(tags.read())) == (version, stored)


def test_second_tagging_run_lists_no_ids(spark, sf001, scratch):
    assert incremental.tag_first_mentions_run_job(spark, sf001, scratch).count() > 0
    assert incremental.tag_first_mentions_run_job(spark, sf001, scratch).count() == 0


def test_small_and_large_batches_are_searched_alike(spark, sf001, capsys):
    t = Tables(spark, sf001)
    plans = []
    for batch in (t.commits.limit(1), t.commits):
        capsys.readouterr()
        changes_to_search(t.file_changes, batch).explain()
        plans.append(re.sub(r"#\d+L?|\[.*|plan_id=\d+", "", capsys.readouterr().out.split("BroadcastExchange")[0]))
    assert plans[0] == plans[1] and "Exchange" not in plans[0] and "SortMergeJoin" not in plans[0]


def test_each_export_file_is_searched_once(spark, sf001, scratch):
    t = Tables(spark, sf001)
    changes = f"{scratch}/file_changes"
    half = F.xxhash64("hash") % 2 == 0
    t.file_changes.filter(half).coalesce(1).write.parquet(changes)
    read = lambda: spark.read.schema(SCHEMAS["file_changes"]).parquet(changes)
    store = MentionStore(spark, f"{scratch}/mentions")
    store.add_new_files(read(), t.commits)
    first = store.read().count()
    store.add_new_files(read(), t.commits)
    assert store.read().count() == first > 0
    t.file_changes.filter(~half).coalesce(1).write.mode("append").parquet(changes)
    store.add_new_files(read(), t.commits)
    assert {r.batch for r in store.read().select("batch").distinct().collect()} == {1, 2}
    rows = lambda df: _rows(df.select("project_name", "hash", "reference", "fpath").distinct())
    assert rows(store.read()) == rows(line_hits(t.file_changes))


def test_a_batch_reads_only_later_mentions(spark, sf001, scratch, capsys):
    t = Tables(spark, sf001)
    store = MentionStore(spark, scratch)
    store.add_new_files(t.file_changes, t.commits)
    marks = checkpoint_positions(t.commits, t.repo_tags)
    later = store.read(after=marks)
    batch = commits_since(t.commits, t.repo_tags)
    in_batch = lambda df: _rows(df.join(batch, ["project_name", "hash"], "left_semi"))
    assert in_batch(later) == in_batch(store.read()) and 0 < later.count() < store.read().count()
    capsys.readouterr()
    later.explain()
    assert "PushedFilters: [Or(" in capsys.readouterr().out


def test_merging_does_not_shuffle_untouched_rows(spark, sf001, scratch, capsys):
    sightings_job(spark, sf001).write.parquet(f"{scratch}/stored")
    stored = spark.read.parquet(f"{scratch}/stored")
    batch = stored.filter("reference < 'CVE-2012'").withColumn("branches", F.array(F.lit("new")))
    merged = merge_history(stored, batch)
    capsys.readouterr()
    merged.explain()
    untouched = capsys.readouterr().out.split("Union")[1].split("LeftAnti")[0]
    assert "Exchange" not in untouched
    assert merged.count() == stored.count() and merged.filter("branches = array('new')").count() == batch.count()


# A commit record made up for the test, with paths as git writes them.
HASH = "a" * 40
HEADER = "\x1f".join([HASH, "", "A", "a@x", "2020-01-01T00:00:00+00:00", "A", "a@x", "2020-01-01T00:00:00+00:00", "m\n", "\n"])
PATCH = (
    "diff --git a/my file.txt b/my file.txt\nindex 1..2 100644\n--- a/my file.txt\t\n+++ b/my file.txt\t\n@@ -1 +1 @@\n-old\n+new\n"
    'diff --git "a/b\\303\\251.bin" "b/b\\303\\251.bin"\nnew file mode 100644\nindex 0..1\nBinary files /dev/null and "b/b\\303\\251.bin" differ\n'
)


def test_init_dates_of_paths_with_spaces(spark):
    body = f'{HASH},A,2020-01-01T00:00:00+00:00,2020-01-01T00:00:00+00:00,"m"\n\n{PATCH}'
    records = spark.createDataFrame([(1, "p", "p/1.log", body)], "record_id bigint, project_name string, export_file string, body string")
    assert "my file.txt" in {r.path for r in file_init_dates_log(records).collect()}


def test_stored_sightings_in_a_folder_with_a_space(spark, scratch):
    folder = f"{scratch}/with space"
    text = '[{"hash": "a1", "author_date": "2020-01-01T02:00:00+02:00", "committer_date": "junk"}]'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(folder)
    rows = scan_sightings(spark, folder, "part-*", SIGHTINGS_SCHEMA).select("hash", F.unix_timestamp("author_date").alias("at"), "committer_date").collect()
    assert [(r.hash, r.at, r.committer_date) for r in rows] == [("a1", 1577836800, None)]


def test_consumer_csv_files(spark, sf001, scratch):
    rows = exports.export_reference_csv_format_job(spark, sf001, f"{scratch}/csv")
    assert rows.columns == exports.CONSUMER_COLUMNS
    assert rows.filter(F.col("author_date").isNotNull() & ~F.col("author_date").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\+00:00$")).isEmpty()
    header = spark.read.text(f"{scratch}/csv/report").filter(F.col("value").endswith("committer_date")).first().value
    assert header.startswith((",reference,", '"",reference,'))
    for name in ("sightings", "report", "report_cve"):
        assert {p.suffix for p in Path(scratch, "csv", name).glob("part-*")} == {".gz"}


def test_large_exports_are_compressed(spark, sf001, scratch):
    exports.export_first_sightings_csv_job(spark, sf001, f"{scratch}/first")
    exports.export_sightings_json_job(spark, sf001, f"{scratch}/json")
    for folder in ("first/all", "first/cve", "json"):
        assert {p.suffix for p in Path(scratch, folder).glob("part-*")} == {".gz"}


def test_published_exports_of_each_base_name(spark, sf001, scratch):
    Path(scratch, "other.json").mkdir()
    first = exports.publish_repository_exports_job(spark, sf001, scratch).collect()
    assert sum(r.rows for r in first) == incremental.mine_sightings_job(spark, sf001).count()
    old = {p: sorted(x.name for x in p.iterdir()) for p in Path(scratch).glob("*.json")}
    assert _rows(exports.publish_repository_exports_job(spark, sf001, scratch)) == sorted(map(str, first))
    assert {p.name for p in old} == {"other.json"} | {f"{r.outfile_basename}.json" for r in first}
    for r in first:
        folder = Path(scratch, f"{r.outfile_basename}.json")
        assert sorted(x.name for x in folder.iterdir()) != old[folder]
        records = [json.loads(line) for f in sorted(folder.glob("part-*")) for line in gzip.decompress(f.read_bytes()).decode().split("\n") if line]
        dates = [x["author_date"] or "~" for x in records]
        assert (len(records), sorted({x["project_name"] for x in records}), dates) == (r.rows, r.projects, sorted(dates))
        text = spark.read.options(header=True, multiLine=True, escape='"').csv(f"{scratch}/{r.outfile_basename}.csv")
        assert text.count() == r.rows and set(text.columns) == set(SIGHTINGS_COLUMNS)
        assert {p.suffix for kind in ("json", "csv") for p in Path(scratch, f"{r.outfile_basename}.{kind}").glob("part-*")} == {".gz"}


def test_lists_in_script_text(spark):
    # Strings made up for the test.
    items = ["a", "it's", 'say "it\'s"', "back\\slash\n\r\t", "\x1b[0m\x7f\x00\x85", "é 漢", ""]
    df = spark.createDataFrame([(items,), ([],)], "items array<string>")
    assert [r[0] for r in df.select(exports._python_list(F.col("items"))).collect()] == [repr(items), "[]"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_lag_and_lead_reports(spark, data_dir, sf):
    root = str(data_dir / sf)
    lead = evidence.project_lead_report_job(spark, root).collect()
    assert lead and all(r.only_ids <= r.first_ids <= r.ids for r in lead)
    lag = evidence.reference_first_seen_lag_job(spark, root).collect()
    assert len({r.reference for r in lag}) == len(lag)
    assert all(r.lag_days == (r.first_seen.date() - r.disclosure_date.date()).days for r in lag)
