import datetime as dt

import pytest
from pyspark.sql import functions as F

import history as H
from vulntrail.operators import firsts, mentions, report, tags
from vulntrail.operators.files import file_init_dates
from vulntrail.plans import sightings as jobs
from vulntrail.sources.tables import SIGHTINGS_COLUMNS

CVE = "CVE-2020-1111"


@pytest.fixture(scope="module")
def small(spark):
    return {
        "commits": H.commits_df(spark),
        "changes": H.changes_df(spark),
        "sources": H.sources_df(spark),
        "branches": H.branches_df(spark),
    }


def _keys(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_commit_mentions_small_history(spark, small):
    got = _keys(mentions.commit_mentions(small["commits"], small["changes"]), "project_name", "hash", "reference", "fpath")
    assert got == [
        ("alpha", "a1", CVE, "COMMIT_MSG"),
        ("alpha", "a1", CVE, "modules/x.rb"),
        ("alpha", "a2", "BID-77", "db/index.json"),
        ("alpha", "a2", CVE, "modules/x.rb"),
        ("alpha", "a4", CVE, "COMMIT_MSG"),
        ("alpha", "a4", "MS08-067", "COMMIT_MSG"),
        ("beta", "b1", CVE, "exploits/1.txt"),
    ]


def test_first_by_author_date_and_history_disagree_on_rebase(spark, small):
    by_date = _keys(firsts.first_by_author_date(small["commits"], small["changes"]), "project_name", "reference", "hash")
    assert by_date == [("alpha", "BID-77", "a2"), ("alpha", CVE, "a2"), ("alpha", "MS08-067", "a4"), ("beta", CVE, "b1")]
    in_history = _keys(firsts.first_in_history(small["commits"], small["changes"]), "project_name", "reference", "hash")
    assert in_history == [("alpha", "BID-77", "a2"), ("alpha", CVE, "a1"), ("alpha", "MS08-067", "a4"), ("beta", CVE, "b1")]


def test_file_init_dates_come_from_first_commit_in_history(spark, small):
    dates = {r.path: r for r in file_init_dates(small["commits"], small["changes"]).collect()}
    assert dates["modules/x.rb"].author_date == H.ts(1, 10, 10).replace(tzinfo=None)


def test_first_sighting_report_small_history(spark, small):
    s = mentions.mine_sightings(small["commits"], small["changes"], small["branches"], small["sources"])
    rows = {(r.reference, r.project_name): r for r in report.first_sighting_report(s).collect()}
    assert set(rows) == {(CVE, "alpha"), (CVE, "beta"), ("MS08-067", "alpha")}
    assert rows[(CVE, "alpha")].hash == "a2"
    assert rows[(CVE, "alpha")].min_date == dt.datetime(2020, 1, 5, 10, 0)
    assert rows[(CVE, "beta")].min_date == dt.datetime(2020, 1, 7, 4, 0)
    assert rows[("MS08-067", "alpha")].reftype == "MS08"
    utc = {(r.reference, r.project_name): r for r in report.first_sighting_report(s, shift=False).collect()}
    assert utc[(CVE, "alpha")].min_date == dt.datetime(2020, 1, 5, 12, 0)
    assert utc[(CVE, "beta")].min_date == dt.datetime(2020, 1, 6, 23, 0)
    overall = {r.reference: r.hash for r in report.first_overall(report.first_sighting_report(s)).collect()}
    assert overall == {CVE: "a2", "MS08-067": "a4"}


def test_sightings_branches_and_repo_fields(spark, small):
    s = mentions.mine_sightings(small["commits"], small["changes"], small["branches"], small["sources"])
    assert s.columns == SIGHTINGS_COLUMNS
    rows = {(r.hash, r.reference, r.fpath): r for r in s.collect()}
    a1 = rows[("a1", CVE, "COMMIT_MSG")]
    assert a1.branches == ["main"] and a1.in_main_branch is True
    assert rows[("a2", "BID-77", "db/index.json")].branches == ["dev"]
    assert rows[("a2", "BID-77", "db/index.json")].in_main_branch is False
    assert rows[("b1", CVE, "exploits/1.txt")].data_source is None
    assert a1.author_name == "Dev, One"


def test_second_run_after_checkpoint(spark, small):
    t = H.tags_df(spark, [("alpha", "last_run", "a3", None), ("alpha", CVE, "a2", None)])
    batch = tags.commits_since(small["commits"], t)
    assert _keys(batch.filter("project_name = 'alpha'"), "hash") == [("a4",)]
    fresh = tags.new_references(mentions.commit_mentions(tags.restrict_to(small["commits"], batch), small["changes"]), t)
    assert _keys(fresh.filter("project_name = 'alpha'"), "reference") == [("MS08-067",)]
    winners = firsts.first_by_author_date(tags.restrict_to(small["commits"], batch), small["changes"])
    replaced = {r.tag_name: r.hash for r in tags.upsert_tags(winners, t, "replace").filter("project_name='alpha'").collect()}
    assert replaced[CVE] == "a4"
    earliest = {r.tag_name: r.hash for r in tags.upsert_tags(winners, t, "earliest", small["commits"]).filter("project_name='alpha'").collect()}
    assert earliest[CVE] == "a2" and earliest["MS08-067"] == "a4" and earliest["last_run"] == "a3"


def test_commit_novelty(spark, small):
    t = H.tags_df(spark)
    batch = tags.commits_since(small["commits"], t, tags.SIMPLE_DRILLER)
    novel = tags.commit_novelty(batch, tags.tag_first_mentions(small["commits"], mentions.line_hits(small["changes"]), t))
    counts = {r.hash: r.n_new for r in novel.collect()}
    assert counts == {"a1": 1, "a2": 1, "a3": 0, "a4": 1, "b1": 1}


def test_consolidate_files_takes_many_files_of_one_commit(spark):
    """One commit with one identifier in 100,000 files is a single group; it must not cost the square of its size."""
    rows = spark.range(100_000).select(
        F.lit(CVE).alias("reference"), F.lit("a1").alias("hash"), F.when(F.col("id") % 2 == 0, "alpha").alias("project_name"),
        F.format_string("f%06d", "id").alias("fpath"), F.col("id").alias("n"),
    )
    out = report.consolidate_files(rows).collect()
    assert len(out) == 1
    assert (out[0].project_name, out[0].n, len(out[0].fpath), out[0].fpath[1]) == ("alpha", 0, 100_000, "f000001")


def test_first_report_is_one_row_per_key(spark, sf001):
    rep = jobs.first_sighting_report_job(spark, sf001)
    assert rep.count() == rep.select("reference", "project_name").distinct().count() > 0
    assert rep.filter(F.exists("fpath", lambda p: F.array_contains(F.split(p, "/"), "db"))).count() == 0


def test_earliest_tags_do_not_depend_on_batching(spark, sf001):
    from vulntrail.sources.tables import Tables

    t = Tables(spark, sf001)
    commits = t.commits
    empty = spark.createDataFrame([], t.repo_tags.schema)
    one_run = tags.upsert_tags(firsts.first_by_author_date(commits, t.file_changes), empty, "earliest", commits)
    early = commits.filter("commit_seq <= 40")
    late = commits.filter("commit_seq > 40")
    first = tags.upsert_tags(firsts.first_by_author_date(early, t.file_changes), empty, "earliest", commits)
    first_tags = first.select("project_name", "tag_name", "hash", F.lit(None).cast("timestamp").alias("tagged_at"))
    second = tags.upsert_tags(firsts.first_by_author_date(late, t.file_changes), first_tags, "earliest", commits)
    assert _keys(one_run, "project_name", "tag_name", "hash") == _keys(second, "project_name", "tag_name", "hash")


def test_input_partitioning_does_not_change_sightings(spark, sf001):
    from vulntrail.sources.tables import Tables

    t = Tables(spark, sf001)
    base = mentions.mine_sightings(t.commits, t.file_changes, t.branch_commits, t.repo_sources)
    shuffled = mentions.mine_sightings(
        t.commits.repartition(3, "msg"), t.file_changes.repartition(13), t.branch_commits.repartition(5), t.repo_sources
    )
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, shuffled.collect()))


def test_first_per_project_by_either_date(spark, small):
    rows = firsts.first_per_project(small["commits"], small["changes"]).select("project_name", "reference", "hash", F.unix_seconds("min_date")).collect()
    at = lambda month, day, hour: int(H.ts(month, day, hour).timestamp())
    assert sorted(map(tuple, rows)) == [
        ("alpha", "BID-77", "a2", at(1, 5, 12)),
        ("alpha", "CVE-2020-1111", "a2", at(1, 5, 12)),  # authored before a1, which comes first in history
        ("alpha", "MS08-067", "a4", at(2, 1, 8)),
        ("beta", "CVE-2020-1111", "b1", at(1, 6, 23)),  # committed before it was authored
    ]


@pytest.mark.parametrize("tagged,want", [
    ({"alpha": "a2"}, [("alpha", "a4", True), ("beta", "b1", True)]),
    ({"alpha": "a4", "beta": "b1"}, [("alpha", "a4", False), ("beta", "b1", False)]),
    ({"alpha": "gone", "empty": "e1"}, [("alpha", "a4", True), ("beta", "b1", True), ("empty", "e1", False)]),
])
def test_checkpoints_move_to_the_newest_commit(spark, small, tagged, want):
    t = H.tags_df(spark, [(p, "last_run", h, None) for p, h in tagged.items()])
    moved = tags.advance_checkpoint(tags.commits_since(small["commits"], t), t, small["commits"])
    assert sorted(map(tuple, moved.collect())) == want
