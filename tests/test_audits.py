"""Searches and checks of the history against plain Python over the same tables, and small histories worked out by hand."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vulntrail.operators.search import missed_candidates, search_history
from vulntrail.plans import audits, sightings
from vulntrail.sources.tables import SCHEMAS, Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def history(spark, root):
    """Commits, each once, and the distinct file changes of known commits, as plain rows."""
    t = Tables(spark, root)
    commits = {}
    for c in t.commits.collect():
        key = (c.project_name, c.hash)
        if key not in commits or c.commit_seq < commits[key].commit_seq:
            commits[key] = c
    changes = [f for f in t.file_changes.distinct().collect() if (f.project_name, f.hash) in commits]
    return commits, changes


def _texts(history):
    commits, changes = history
    for key, c in commits.items():
        yield key, "COMMIT_MSG", None, c.msg or ""
    for f in changes:
        for line in f.added or []:
            yield (f.project_name, f.hash), f.new_path, line.line_no, line.text or ""


def test_search_equals_plain_search(spark, root, history):
    want = set()
    for key, path, number, text in _texts(history):
        for m in re.finditer("EDB-[0-9]+", text, re.I):
            n = text.count("\n", 0, m.start())
            line = (n + 1, text.split("\n")[n]) if number is None else (number, text)
            want.add((*key, path, *line, m[0]))
    got = [tuple(r)[:6] for r in audits.search_history_job(spark, root).select("project_name", "hash", "fpath", "line_no", "line", "match").collect()]
    assert len(got) == len(set(got)) > 10 and set(got) == want


def test_matches_that_span_lines(spark):
    at = dt.datetime(2020, 1, 1)
    commits = spark.createDataFrame([("p", 1, "a", "x\nfoo\nbar foo bar\nfoo", None, at, 0, None, at, 0, False, [])], SCHEMAS["commits"])
    changes = spark.createDataFrame([], SCHEMAS["file_changes"])
    rows = search_history(commits, changes, r"FOO\s+bar|foo$").collect()
    assert sorted((r.line_no, r.line, r.match) for r in rows) == [(2, "foo", "foo\nbar"), (3, "bar foo bar", "foo bar"), (4, "foo", "foo")]


def test_candidates_beside_recognised_ids(spark):
    # Texts made up for the test.
    cases = {
        "CNVD-2021-55 ms08_067 MS08-067 forbid-x1 msg1": ["CNVD-2021-55", "ms08_067"],
        "CVE-2020-1234abc xCVE-1 CVE-2020-1-VU-9": [],
        "MS-1CVE-2020-1 GHSA-aaaa-bbbb-cccvu-12 BID-१VU-9": ["VU-9"],
    }
    texts = spark.createDataFrame([(t,) for t in cases], "text string")
    got = {r.text: r.found for r in texts.select("text", missed_candidates(F.col("text")).alias("found")).collect()}
    assert got == cases


def test_export_checks_equal_plain_counts(spark, root, history):
    t, (commits, _) = Tables(spark, root), history
    want = Counter()
    sources = {r.project_name for r in t.repo_sources.collect()}
    branches = {tuple(r) for r in t.branch_commits.collect()}
    on_branch = {(b[0], b[3]) for b in branches}
    for f in t.file_changes.distinct().collect():
        want[f.project_name, "change_without_commit"] += (f.project_name, f.hash) not in commits
        want[f.project_name, "removed_differs"] += f.removed != len(f.deleted)
    for b in branches:
        want[b[0], "branch_without_commit"] += (b[0], b[3]) not in commits
    for r in t.repo_tags.distinct().collect():
        want[r.project_name, "tag_without_commit"] += (r.project_name, r.hash) not in commits
    for (project, name), c in commits.items():
        parents = {p for p in c.parents or [] if p is not None}
        want[project, "unknown_project"] += project not in sources
        want[project, "commit_without_branch"] += (project, name) not in on_branch
        want[project, "merge_differs"] += c.merge is not (len(parents) > 1)
        for p in parents:
            parent = commits.get((project, p))
            want[project, "parent_missing"] += parent is None
            want[project, "parent_not_earlier"] += parent is not None and parent.commit_seq >= c.commit_seq
    got = {(r.project_name, r.check): r.records for r in audits.validate_exports_job(spark, root).collect()}
    assert got == {k: n for k, n in want.items() if n} and got


def test_timeline_counts_each_id_once(spark, root):
    rows = sorted(audits.reference_timeline_job(spark, root).collect(), key=lambda r: (r.reftype, r.month))
    dates = {(r.project_name, r.hash): r.min_date for r in sightings.add_min_date_job(spark, root).collect()}
    first, seen = {}, defaultdict(set)
    for m in sightings.commit_mentions_job(spark, root).collect():
        if at := dates[m.project_name, m.hash]:
            family = re.match(r"[\w']+", m.reference)[0].upper()
            first[m.reference] = min(first.get(m.reference, at), at)
            seen[family, at.date().replace(day=1)].add(m.hash)
    new = Counter((re.match(r"[\w']+", r)[0].upper(), at.date().replace(day=1)) for r, at in first.items())
    last, total = max(month for _, month in seen), Counter()
    for r in rows:
        total[r.reftype] += r.new_ids
        assert (r.new_ids, r.total_ids, r.commits) == (new[r.reftype, r.month], total[r.reftype], len(seen.get((r.reftype, r.month), ())))
    assert sum(total.values()) == len(first)
    for family in total:
        months = [r.month for r in rows if r.reftype == family]
        assert months[0] == min(m for f, m in seen if f == family) and months[-1] == last
        assert len(months) == (last.year - months[0].year) * 12 + last.month - months[0].month + 1


def test_file_index_equals_plain_walk(spark, root, history):
    commits, changes = history
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for f in changes:
        for p in (f.old_path, f.new_path):
            if p is not None:
                find((f.project_name, p))
        if f.change_type == "RENAME" and f.old_path is not None and f.new_path is not None:
            parent[find((f.project_name, f.old_path))] = find((f.project_name, f.new_path))
    names, last = defaultdict(set), {}
    for node in parent:
        names[find(node)].add(node[1])
    for f in changes:
        path = f.new_path if f.new_path is not None else f.old_path
        if path is not None:
            file, at = find((f.project_name, path)), (-commits[f.project_name, f.hash].commit_seq, f.change_type == "DELETE", path)
            last[file] = min(last.get(file, at), at)
    first = {}
    for h in sightings.added_line_mentions_job(spark, root).collect():
        if h.fpath is not None:
            key, c = (find((h.project_name, h.fpath)), h.reference), commits[h.project_name, h.hash]
            if key not in first or c.commit_seq < first[key].commit_seq:
                first[key] = c
    want = sorted((file[0], last[file][2], ref, sorted(names[file]), c.hash, c.author_date, last[file][1]) for (file, ref), c in first.items())
    got = sorted(tuple(r) for r in audits.exploit_file_index_job(spark, root).collect())
    assert got == want and any(len(r[3]) > 1 for r in got)
