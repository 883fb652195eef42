import datetime as dt

from pyspark.sql import functions as F

import history as H
from vulntrail.operators.graph import reachable_since
from vulntrail.operators.history import merge_history
from vulntrail.operators.mentions import mine_sightings
from vulntrail.operators.ordering import number_in_order
from vulntrail.sources import catalog
from vulntrail.sources.exports import read_csv, read_json_records, scan_sightings, write_csv, write_json_records
from vulntrail.sources.tables import SCHEMAS, SIGHTINGS_SCHEMA
from vulntrail.sources.versioned import VersionedTable

# A git log text export with two records, made up for the tests: a rename with a hunk, a new
# file, a deleted file, a quoted path, an added line starting with "++", CRLF content and a merge.
H1 = "a" * 40
H2 = "b" * 40
H3 = "c" * 40
LOG = (
    "\x1e" + "\x1f".join([H1, "", "Dev, One", "dev@example.test", "2020-01-10T10:00:00+02:00",
                          "Dev, One", "", "2020-01-10T10:30:00Z", "Add x\n\nBody CVE-2020-1\n"]) + "\x1f\n"
    "diff --git a/old name.rb b/new name.rb\n"
    "similarity index 90%\n"
    "rename from old name.rb\n"
    "rename to new name.rb\n"
    "index 1..2 100644\n"
    "--- a/old name.rb\n"
    "+++ b/new name.rb\n"
    "@@ -3,4 +3,5 @@ def f\n"
    " keep\n"
    "-gone\n"
    "+++x\n"
    "+crlf\r\n"
    " keep2\n"
    "\\ No newline at end of file\n"
    "@@ -20 +21,2 @@\n"
    "+a\n"
    "+b\n"
    "diff --git a/added.txt b/added.txt\n"
    "new file mode 100644\n"
    "--- /dev/null\n"
    "+++ b/added.txt\n"
    "@@ -0,0 +1 @@\n"
    "+first\n"
    "diff --git \"a/caf\\303\\251.txt\" \"b/caf\\303\\251.txt\"\n"
    "deleted file mode 100644\n"
    "--- \"a/caf\\303\\251.txt\"\n"
    "+++ /dev/null\n"
    "@@ -1,2 +0,0 @@\n"
    "-x\n"
    "-y\n"
    "\n\x1e" + "\x1f".join([H2, f"{H1} {H3}", "Bot", "bot@example.test", "2020-01-11T00:00:00-05:00",
                            "Bot", "bot@example.test", "2020-01-11T00:00:00-05:00", "Merge\n"]) + "\x1f\n"
    "\n\x1e" + "broken header without separators\n"
)


def test_catalogue_round_trip(spark, scratch):
    text = '{"one": {"name": "One", "fullname": "exploit/one", "path": "/m/one.rb", "description": null, ' \
           '"disclosure_date": "2013-01-03", "mod_time": "2021-04-01 14:17:28 +0000", "rank": 300, ' \
           '"references": ["CVE-2012-1000"]}, "two": {"name": "Two", "fullname": "aux/two", "path": "/m/two.rb", ' \
           '"mod_time": "2017-07-24 06:26:21 +0000", "references": []}}'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{scratch}/cat")
    rows = {r.name: r for r in catalog.scan_module_metadata(spark, f"{scratch}/cat").collect()}
    assert rows["One"].references == ["CVE-2012-1000"] and rows["One"].description is None
    assert rows["Two"].disclosure_date is None and rows["Two"].references == []


def _sightings(spark):
    return mine_sightings(H.commits_df(spark), H.changes_df(spark), H.branches_df(spark), H.sources_df(spark))


def test_json_and_csv_round_trips(spark, scratch):
    s = _sightings(spark).withColumn("msg", F.concat("msg", F.lit(' with "quotes", commas\nand lines ')))
    s = s.withColumn("msg", F.when(F.col("hash") == "a2", F.lit("")).otherwise(F.col("msg")))
    write_json_records(s, f"{scratch}/json")
    back = read_json_records(spark, f"{scratch}/json", SIGHTINGS_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, s.collect()))
    raw = spark.read.text(f"{scratch}/json").first().value
    assert '"data_source":null' in raw or '"data_source":"' in raw
    write_csv(s, f"{scratch}/csv")
    again = read_csv(spark, f"{scratch}/csv", s.schema)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, s.collect()))


def test_scan_sightings_reads_arrays_and_lines(spark, scratch):
    s = _sightings(spark)
    folder = f"{scratch}/stored"
    write_json_records(s.drop("data_source"), f"{folder}/lines")
    as_json = s.select(F.to_json(F.struct(*s.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"}).alias("j"))
    body = as_json.agg(F.concat(F.lit("[\n  "), F.array_join(F.collect_list("j"), ",\n  "), F.lit("\n]")).alias("v"))
    body.coalesce(1).write.text(f"{folder}/arrays")
    import glob
    import shutil

    shutil.copy(glob.glob(f"{folder}/lines/part-*.json")[0], f"{folder}/vul_sightings_a.json")
    shutil.copy(glob.glob(f"{folder}/arrays/part-*")[0], f"{folder}/vul_sightings_b.json")
    shutil.copy(glob.glob(f"{folder}/arrays/part-*")[0], f"{folder}/other.json")
    loaded = scan_sightings(spark, folder)
    assert loaded.count() == 2 * s.count()
    assert loaded.filter(F.col("data_source").isNull()).count() >= s.count()
    assert loaded.filter(F.col("author_date").isNull()).count() == 0


def test_merge_history_law(spark):
    s = _sightings(spark)
    history = s.withColumn("branches", F.array().cast("array<string>"))
    once = merge_history(history, s)
    twice = merge_history(once, s)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, s.collect()))


def test_versioned_table_switches_after_write(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/table")
    assert not t.exists()
    t.write(spark.range(3))
    first = t.current_path()
    t.write(t.read().union(spark.range(3, 5)))
    assert t.current_path() != first and t.read().count() == 5


def test_number_in_order_is_dense_and_total(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(7)
    rows = number_in_order(df, [F.col("k").asc()]).collect()
    assert sorted((r.k, r.pos) for r in rows) == [(k, k + 1) for k in range(1000)]


def _commit(project, seq, h, parents):
    t = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=seq)
    return (project, seq, h, "m", None, t, 0, None, t, 0, len(parents) > 1, parents)


def test_reachability_includes_old_commits_merged_late(spark, scratch):
    # History: a chain c1..c4 tagged at c3; side branch s1 forks from c1 and is merged at c6.
    rows = [
        _commit("p", 1, "c1", []),
        _commit("p", 2, "c2", ["c1"]),
        _commit("p", 3, "c3", ["c2"]),
        _commit("p", 4, "s1", ["c1"]),
        _commit("p", 5, "c4", ["c3"]),
        _commit("p", 6, "c5", ["c4", "s1"]),
        _commit("p", 7, "dangling", ["c2"]),
        _commit("p", 8, "head", ["c5", "missing"]),
        _commit("q", 1, "q1", []),
        _commit("q", 2, "q2", ["q1"]),
    ]
    commits = spark.createDataFrame(rows, SCHEMAS["commits"])
    tags = spark.createDataFrame([("p", "last_run", "c3", None)], SCHEMAS["repo_tags"])
    got = sorted((r.project_name, r.hash) for r in reachable_since(commits, tags, f"{scratch}/graph").collect())
    assert got == [("p", "c4"), ("p", "c5"), ("p", "head"), ("p", "s1"), ("q", "q1"), ("q", "q2")]


def test_reachability_long_chain(spark, scratch):
    rows = [_commit("p", i, f"n{i}", [f"n{i - 1}"] if i > 1 else []) for i in range(1, 301)]
    commits = spark.createDataFrame(rows, SCHEMAS["commits"])
    tags = spark.createDataFrame([("p", "last_run", "n100", None)], SCHEMAS["repo_tags"])
    assert reachable_since(commits, tags, f"{scratch}/graph").count() == 200


def test_stream_batches_replay_without_change(spark, scratch):
    from vulntrail.streaming.sightings_stream import SightingsStream

    commits, changes = H.commits_df(spark), H.changes_df(spark)
    none_change = F.lit(None).cast(changes.schema.simpleString())
    none_commit = F.lit(None).cast(commits.schema.simpleString())
    as_commits = commits.select(F.lit("commit").alias("kind"), F.struct(*commits.columns).alias("commit"), none_change.alias("change"))
    as_changes = changes.select(F.lit("change").alias("kind"), none_commit.alias("commit"), F.struct(*changes.columns).alias("change"))
    job = SightingsStream(spark, f"{scratch}/state", H.branches_df(spark), H.sources_df(spark))
    job.process_batch(as_changes.filter("change.hash = 'a2'"), 0)
    job.process_batch(as_commits, 1)
    job.process_batch(as_changes, 2)
    first = sorted(map(tuple, job.current().collect()))
    job.process_batch(as_changes, 2)
    assert sorted(map(tuple, job.current().collect())) == first
    want = mine_sightings(commits, changes, H.branches_df(spark), H.sources_df(spark))
    assert first == sorted(map(tuple, want.collect()))
