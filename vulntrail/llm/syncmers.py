"""Document fingerprints from closed syncmers over words.

A run of ``RUN_WORDS`` words is an anchor when, among the groups of ``GROUP_WORDS`` words inside it,
the one with the smallest hash is the first or the last. Whether a run is an anchor depends on its
own words only, so a passage has the same anchors wherever it stands. Texts are compared by all their
anchors and the order in which these follow each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulntrail.llm.sql_text import let, positions, run_hashes, text_words
from vulntrail.llm.tables import stored
from vulntrail.operators.ordering import number_in_order
from vulntrail.session import checkpoint_root

RUN_WORDS, GROUP_WORDS = 5, 2
PRINTED = 64  # anchors that a printed fingerprint shows: those with the smallest hashes
OCCURRENCE_BITS = 31


def _hash(*parts: Column) -> Column:
    return F.xxhash64(*parts).bitwiseAND(F.lit((1 << 32) - 1))


def anchors(text: Column) -> Column:
    """The anchors of a text in order: ``position`` (of the first word, from 0) and ``hash`` (32 bits).

    A text with fewer words than a run is one anchor as a whole; one without words has none.
    """
    inner = RUN_WORDS - GROUP_WORDS

    def chosen(words: Column) -> Column:
        def at_edge(g: Column) -> Column:
            smallest_at_edge = lambda i: F.least(F.get(g, i), F.get(g, i + inner)) <= F.least(*(F.get(g, i + k) for k in range(1, inner)))
            found = F.filter(positions(F.size(words) - (RUN_WORDS - 1)), smallest_at_edge)
            run = lambda i: _hash(*(F.get(g, i + k) for k in range(0, inner, GROUP_WORDS)), F.get(g, i + inner))
            return F.transform(found, lambda i: F.struct(i.alias("position"), run(i).alias("hash")))

        whole = F.array(F.struct(F.lit(0).alias("position"), _hash(F.array_join(words, " ")).alias("hash")))
        return F.when(F.size(words) >= RUN_WORDS, let(run_hashes(words, 1), at_edge)).when(F.size(words) > 0, whole).otherwise(F.slice(whole, 1, 0))

    return let(text_words(text), chosen)


def numbered_anchors(text: Column) -> Column:
    """All anchors of a text by hash: ``key`` (the hash, then how many equal ones stand before it) and ``position``."""

    def numbered(s: Column) -> Column:
        def before(x: Column, i: Column) -> Column:
            # Equal hashes are neighbours, so their number before i is found by halving steps.
            steps = F.array(*(F.lit(1 << k) for k in reversed(range(OCCURRENCE_BITS - 1))))
            reached = lambda n, step: F.when((i - n >= step) & (F.get(s, i - n - step)["hash"] == x["hash"]), n + step).otherwise(n)
            return F.when((i > 0) & (F.get(s, i - 1)["hash"] == x["hash"]), F.aggregate(steps, F.lit(0), reached)).otherwise(0)

        key = lambda x, i: F.shiftleft(x["hash"], OCCURRENCE_BITS) + before(x, i)
        return F.transform(s, lambda x, i: F.struct(key(x, i).alias("key"), x["position"].alias("position")))

    return let(F.sort_array(F.transform(anchors(text), lambda a: F.struct(a["hash"].alias("hash"), a["position"].alias("position")))), numbered)


def likeness(a: Column, b: Column) -> Column:
    """The share of their numbered anchors that two texts have in common, from 0 to 1.

    Anchors with equal hashes are paired one to one in the order of their positions. A pair counts
    when the pair before it is the same in both texts, and so does the first one: a passage that
    moved as a whole counts but for its edges, the same anchors in another order don't. Two texts
    without anchors are alike.
    """
    sided = lambda c, side: F.transform(c, lambda x: F.struct(x["key"].alias("key"), F.lit(side).alias("side"), x["position"].alias("position")))

    def pairs(s: Column) -> Column:
        first = F.filter(F.transform(s, lambda x, i: F.struct(x["key"].alias("key"), x["position"].alias("a"), F.get(s, i + 1).alias("next"))), lambda x: x["key"] == x["next"]["key"])
        return F.sort_array(F.transform(first, lambda x: F.struct(x["a"].alias("a"), x["next"]["position"].alias("b"))))

    in_second = lambda p: F.sort_array(F.transform(p, lambda x, i: F.struct(x["b"].alias("b"), i.alias("i"))))
    following = lambda q: F.size(F.filter(q, lambda x, j: (j == 0) | (x["i"] == F.get(q, j - 1)["i"] + 1)))
    common = let(let(let(F.sort_array(F.concat(sided(a, 0), sided(b, 1))), pairs), in_second), lambda q: F.struct(F.size(q).alias("paired"), following(q).alias("matched")))
    share = lambda c: F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(c["matched"] / (F.size(a) + F.size(b) - c["paired"]))
    return let(common, share)


def written(numbered: Column) -> Column:
    """The ``PRINTED`` smallest different hashes of numbered anchors as text, eight hex digits each."""
    hashes = F.transform(numbered, lambda x: F.shiftright(x["key"], OCCURRENCE_BITS))
    return F.array_join(F.transform(F.slice(F.array_distinct(hashes), 1, PRINTED), lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def spliced_with_next(docs: DataFrame) -> DataFrame:
    """Each document with the text of the next one, and a text made of both.

    Returns ``doc_id, text, next_text, spliced``. The next document is the one with the
    next higher ``doc_id``, after the last the first. ``spliced`` is the text with its last half,
    rounded down, replaced by as many characters from the beginning of the next one, or by all it
    has. Null counts as empty. Rows that repeat a ``doc_id`` stay; as a next document, one of them counts.

    Ids alone are put in order. Then every text is sent to its id, and from there to the id before it.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = stored(number_in_order(texts.select("doc_id").distinct(), [F.col("doc_id")]), "order")
    following = F.col("pos") % F.lit(order.count()) + 1
    links = order.select("doc_id", "pos").join(order.select(following.alias("pos"), F.col("doc_id").alias("before")), "pos").drop("pos")
    placed = texts.join(links, "doc_id")
    given = placed.dropDuplicates(["doc_id"]).select(F.col("before").alias("doc_id"), F.col("text").alias("next_text"))
    half = F.floor(F.length("text") / 2).cast("int")
    spliced = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    return placed.join(given, "doc_id").select("doc_id", "text", "next_text", spliced.alias("spliced"))
