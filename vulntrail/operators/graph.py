"""Reachability over commit parent links: the true ``checkpoint..HEAD`` revision range.

Parents always come before children in ``commit_seq``, and HEAD has the largest ``commit_seq`` of
its project. So a commit reaches HEAD (is an ancestor of it, or HEAD itself) exactly when the
largest ``commit_seq`` among its descendants is HEAD's. The same holds for the checkpoint within
the commits up to the checkpoint's ``commit_seq``, because every path from an ancestor down to the
checkpoint stays inside that range.

The largest descendant is found by iterated joins with pointer jumping: every commit keeps a
pointer to the best descendant found so far and, each round, takes the best of its own pointer,
its pointer's pointer and its children's pointers. A chain of n commits converges in about
log2(n) rounds instead of n. Commits whose pointer has reached the largest ``commit_seq`` are done and
leave the jumps, where they would all meet on that one commit. Each round is a few shuffles of commit-sized rows written to a table
in the shared work folder (cutting lineage), and the loop ends when a round changes no pointer,
so any depth is handled exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulntrail.operators.commits import commit_keys
from vulntrail.operators.tags import LAST_RUN, checkpoint_positions

_INSTANCE = ["g", "project_name"]


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: the next round starts from files, not lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a, b``, of any type with an order) can reach: ``node, component``.

    Rounds of joins link a node's larger neighbours to its smallest one, then its smaller ones, until a round
    changes nothing; the links are stars by then. The smallest neighbour comes from an aggregate that
    combines before the shuffle, so no node's neighbours meet in one task. Nodes without edges aren't returned.
    """
    turned = lambda df: df.select(F.col("b").alias("a"), F.col("a").alias("b"))
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, rounds = _stored(links, f"{work_dir}/links-0"), 0
    while True:
        rounds += 1
        both = links.unionByName(turned(links))
        large = both.filter("b > a").join(both.groupBy("a").agg(F.min("b").alias("least")), "a")
        large = large.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        new = _stored(small.filter("a <> b").distinct(), f"{work_dir}/links-{rounds}")
        if new.count() == links.count() and new.join(links, ["a", "b"], "left_anti").isEmpty():
            centres = new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
        links = new


def max_descendant(nodes: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """For each node, the ``(seq, hash)`` struct of its descendant with the largest ``seq``.

    ``nodes``: ``g, project_name, hash, seq``; ``edges``: ``g, project_name, parent, child``
    within the same instance ``(g, project_name)``. Returns ``g, project_name, hash, best``.
    The edges and each round's pointers are written under ``work_dir`` (a shared folder), so a
    round is one job over stored files and a lost executor only repeats the current round.
    """
    edges = _stored(edges.select(*_INSTANCE, "parent", "child"), f"{work_dir}/edges")
    last = nodes.groupBy(*_INSTANCE).agg(F.max("seq").alias("last"))
    start = nodes.join(last, _INSTANCE).select(*_INSTANCE, "hash", F.struct("seq", "hash").alias("best"), "last")
    state = _stored(start, f"{work_dir}/round-0")
    done = F.col("best.seq") == F.col("last")
    rounds = 0
    while True:
        rounds += 1
        far = state.select(*_INSTANCE, F.col("hash").alias("__to"), F.col("best").alias("__far"))
        same_target = [
            F.col("s.g") == F.col("t.g"),
            F.col("s.project_name") == F.col("t.project_name"),
            F.col("s.best.hash") == F.col("t.__to"),
        ]
        jumped = (
            state.filter(~done).alias("s")
            .join(far.alias("t"), same_target, "left")
            .select("s.g", "s.project_name", "s.hash", "s.best", "s.last", "t.__far")
        )
        from_children = (
            edges.join(state.select(*_INSTANCE, F.col("hash").alias("child"), F.col("best").alias("__child_best")), [*_INSTANCE, "child"])
            .groupBy(*_INSTANCE, F.col("parent").alias("hash"))
            .agg(F.max("__child_best").alias("__kids"))
        )
        merged = jumped.join(from_children, [*_INSTANCE, "hash"], "left")
        new_best = F.greatest(F.col("best"), F.coalesce("__far", "best"), F.coalesce("__kids", "best"))
        improved = merged.select(*_INSTANCE, "hash", new_best.alias("best"), "last", F.col("best").alias("__old"))
        updated = _stored(improved.unionByName(state.filter(done).withColumn("__old", F.col("best"))), f"{work_dir}/round-{rounds}")
        changed = updated.filter(F.col("best") != F.col("__old")).limit(1).count()
        state = updated.drop("__old")
        if changed == 0:
            return state.drop("last")


def reachable_since(commits: DataFrame, repo_tags: DataFrame, work_dir: str, name: str = LAST_RUN) -> DataFrame:
    """Commits reachable from HEAD and not from the ``name`` checkpoint, following parents.

    HEAD is each project's commit with the largest ``commit_seq``. Parent hashes not present in
    the project are ignored. Without the checkpoint (or with its hash missing), every commit
    reachable from HEAD is returned.
    """
    keys = commit_keys(commits)
    marks = checkpoint_positions(commits, repo_tags, name).filter(F.col("checkpoint_seq").isNotNull())
    parents = (
        commits.select("project_name", F.col("hash").alias("child"), F.explode("parents").alias("parent"))
        .distinct()
        .join(keys.select("project_name", F.col("hash").alias("parent")), ["project_name", "parent"], "left_semi")
    )
    head_nodes = keys.select(F.lit("head").alias("g"), "project_name", "hash", F.col("commit_seq").alias("seq"))
    ckpt_nodes = (
        keys.join(marks.select("project_name", "checkpoint_seq"), "project_name")
        .filter(F.col("commit_seq") <= F.col("checkpoint_seq"))
        .select(F.lit("ckpt").alias("g"), "project_name", "hash", F.col("commit_seq").alias("seq"))
    )
    nodes = head_nodes.unionByName(ckpt_nodes)
    edges = parents.join(
        nodes.select("g", "project_name", F.col("hash").alias("child")), ["project_name", "child"]
    ).join(nodes.select("g", "project_name", F.col("hash").alias("parent")), ["g", "project_name", "parent"], "left_semi")
    best = max_descendant(nodes, edges, work_dir)
    targets = (
        keys.groupBy("project_name").agg(F.max("commit_seq").alias("target")).withColumn("g", F.lit("head"))
        .unionByName(marks.select("project_name", F.col("checkpoint_seq").alias("target"), F.lit("ckpt").alias("g")))
    )
    reach = best.join(targets, _INSTANCE).filter(F.col("best.seq") == F.col("target")).select(*_INSTANCE, "hash")
    from_head = reach.filter(F.col("g") == "head").drop("g")
    from_ckpt = reach.filter(F.col("g") == "ckpt").drop("g")
    out = from_head.join(from_ckpt, ["project_name", "hash"], "left_anti")
    return out.join(keys, ["project_name", "hash"]).select("project_name", "hash", "commit_seq")
