"""Mixing sources to target weights by pivotal dependent rounding of copy numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulntrail.llm.sql_text import WORD
from vulntrail.llm.tables import stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5  # words of the mix for each word of the corpus
MOST_COPIES = 2
BLOCK = 256  # documents or residuals that are rounded together
SEED = 42


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """The words that each source gives: ``source, source_size, documents, target``.

    Sources take the weights in turn, in the order of their names with null last. The mix has
    ``share`` times all words. A source that would give more than ``most`` times its own words stops
    there, and the others share the rest by weight. So all targets are ``weight * level``, or the
    stop if that is lower, for one level, which follows from running sums over the sources in the
    order in which they reach their stops. There is one row for each source here.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    weighted = weighted.withColumn("stop", F.col("source_size") * float(most)).withColumn("reached", F.col("stop") / F.col("weight"))
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy("reached", F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("stop").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * float(share) - before) / left
    levels = weighted.withColumn("level", level)
    level = F.min(F.when(F.col("level") <= F.col("reached"), F.struct("reached", "level"))).over(everything)["level"]
    target = F.least("stop", F.coalesce(F.col("weight") * F.col("common"), F.col("stop")))
    return levels.withColumn("common", level).select("source", "source_size", "documents", target.alias("target"))


def _chance(*of: Column) -> Column:
    """A number from 0 to 1 that depends on nothing but its arguments."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *of), 11) / float(1 << 53)


def _paired(done: Column, a: Column, b: Column) -> Column:
    """Move words between two fractional copies until one of them is whole.

    ``a`` and ``b`` have a fraction ``p`` of a copy of ``size`` words each. Words go from one to the
    other until one fraction is 0 or 1; the direction is drawn so that each fraction stays as it is
    on average, and the sum of the words never changes.
    """
    up = F.least(a["size"] * (1 - a["p"]), b["size"] * b["p"])
    down = F.least(a["size"] * a["p"], b["size"] * (1 - b["p"]))
    rises = _chance(a["doc_id"], a["size"], b["doc_id"], b["size"]) * (up + down) < down
    a_whole = F.when(rises, a["size"] * (1 - a["p"]) <= b["size"] * b["p"]).otherwise(a["size"] * a["p"] <= b["size"] * (1 - b["p"]))
    moved = F.when(rises, up).otherwise(-down)
    fraction = F.when(a_whole, b["p"] - moved / b["size"]).otherwise(a["p"] + moved / a["size"])
    rest, whole = F.when(a_whole, b).otherwise(a), F.when(a_whole, a).otherwise(b)
    return F.struct(
        F.concat(done, F.array(whole.withField("p", F.when(rises == a_whole, 1.0).otherwise(0.0)))).alias("done"),
        rest.withField("p", F.least(F.lit(1.0), F.greatest(F.lit(0.0), fraction))).alias("rest"),
    )


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies, taken``.

    Every document of a source has the same number of copies on average, the source's target over
    its words. The whole part is taken; the fractions are rounded in blocks of ``BLOCK`` documents,
    each of which leaves one document with a fraction. These meet in blocks again, as a tree, until
    one is left for each source. Long documents come first, so the last one is mostly short. It is rounded
    to the nearer side, so the source gives its target up to half of that one's words.
    Null and empty texts, like others without words, are not copied. Reruns give the same mix. Repeated rows count one by one.
    """
    sizes = docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint").alias("size"))
    sizes = stored(sizes, "sizes")
    targets = stored(source_targets(sizes, weights, share, most), "targets").withColumnRenamed("source", "of_source")
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("copies", F.floor(copies).cast("int")).withColumn("p", copies - F.floor(copies))
    result = lambda d: d.select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    parts = [result(rows.filter("p = 0"))]
    largest = targets.agg(F.max("documents")).first()[0] or 0
    document = F.struct("size", "doc_id", "source_size", "target", "copies", "p")
    open_rows = rows.filter("p > 0").select(
        F.coalesce(F.xxhash64("source"), F.lit(0)).alias("key"), F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("documents") / BLOCK)).alias("block"), document.alias("document")
    )
    while True:
        together = F.sort_array(F.collect_list("document"), asc=False)
        start = F.struct(F.slice("all", 1, 0).alias("done"), F.col("all")[0].alias("rest"))
        rounded = F.aggregate(F.slice("all", F.lit(2), F.size("all")), start, lambda s, b: _paired(s["done"], s["rest"], b))
        rounded = stored(open_rows.groupBy("key", "block").agg(together.alias("all")).select("key", "block", rounded.alias("r")), "rounded")
        parts.append(result(rounded.select(F.explode("r.done").alias("d")).select("d.*").withColumn("copies", F.col("copies") + F.col("p").cast("int"))))
        open_rows = rounded.select("key", F.floor(F.col("block") / BLOCK).alias("block"), F.col("r.rest").alias("document"))
        if largest <= BLOCK:
            break
        largest = -(-largest // BLOCK)
    last = open_rows.select("document.*").withColumn("copies", F.col("copies") + F.round("p").cast("int"))
    parts.append(result(last))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
