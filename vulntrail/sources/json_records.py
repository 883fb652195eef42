"""Read the records of JSON files one by one, whether a file is one array or JSON Lines, however large it is.

Files are cut at closing braces, which tasks can do anywhere in a file. Nearly every piece is a record without
its last brace. Only records whose texts hold a brace themselves come in several pieces, and only these pieces
are shuffled, to be put together again.

Entries of one large JSON object may hold objects themselves, so their pieces are told apart by how deep each
one ends. That takes running sums over a file's pieces, first inside stretches and then over the stretches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulntrail.sources.gitlog import numbered_records

# A record begins with its first key. Inside a text a quote is escaped, so no text looks like that.
_BEGINS = r'^[\s\[,]*+\{\s*+"(?:[^"\\]++|\\.)*+"\s*+:'
_STRETCH = 10_000  # pieces of a file whose records are told apart together


def _in_text_after(piece: Column) -> Column:
    """Whether a piece changes between inside and outside of a text: it has an odd number of quotes."""
    return F.length(F.regexp_replace(piece, r'(?s)[^"\\]++|\\.?', "")) % 2 == 1


def _joined(pieces: DataFrame) -> DataFrame:
    """The records of numbered pieces that aren't whole: each from its first piece to the next that ends outside of a text."""
    own_start = F.when(F.col("begins"), F.col("ordinal"))
    placed = pieces.withColumn("stretch", F.floor(F.col("ordinal") / _STRETCH))
    so_far = Window.partitionBy("file_path", "stretch").orderBy("ordinal")
    earlier = Window.partitionBy("file_path").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("file_path", "stretch").agg(F.max(own_start).alias("last")).withColumn("carried", F.max("last").over(earlier))
    started = placed.withColumn("start", F.max(own_start).over(so_far)).join(carried.drop("last"), ["file_path", "stretch"])
    parts = F.sort_array(F.collect_list(F.struct("ordinal", "turns", "value")))
    grouped = started.withColumn("start", F.coalesce("start", "carried")).filter("start is not null").groupBy("file_path", "start").agg(parts.alias("parts"))
    turns = F.array_position(F.transform(F.slice("parts", F.lit(2), F.size("parts")), lambda p: p["turns"]), True)
    return grouped.select(F.array_join(F.slice("parts", F.lit(1), (turns + 1).cast("int"))["value"], "}").alias("value"))


def read_json_texts(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """The text of each record in the files of ``folder`` that match ``pattern``: ``record``.

    Records may hold lists but no objects, and an empty one (``{}``) counts as none. White space between them doesn't matter.
    """
    pieces = (
        spark.read.option("lineSep", "}").option("pathGlobFilter", pattern).text(folder)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"), "value")
        .withColumns({"begins": F.col("value").rlike(_BEGINS), "turns": _in_text_after(F.col("value"))})
    )
    whole = F.col("begins") & ~F.col("turns")
    texts = pieces.filter(whole).select("value").unionByName(_joined(numbered_records(pieces).filter(~whole)))
    return texts.select(F.concat(F.regexp_replace("value", r"^[\s\[,]+", ""), F.lit("}")).alias("record"))


def _opened(piece: Column, in_text: bool) -> Column:
    """How many objects a piece opens outside of texts, if it begins inside or outside of one."""
    bare = F.regexp_replace(piece, r"(?s)\\.", "")
    outside = F.regexp_replace(F.regexp_replace(bare, r'^[^"]*+("|$)', "") if in_text else bare, r'"[^"]*+("|$)', "")
    return F.length(outside) - F.length(F.replace(outside, F.lit("{"), F.lit("")))


def _with_depths(pieces: DataFrame) -> DataFrame:
    """Numbered pieces of files with ``ends``: whether the brace after a piece ends an entry of the outermost object."""
    place = Window.partitionBy("file_path", "stretch").orderBy("ordinal")
    turned = F.sum(F.col("turns").cast("int")).over(place)
    # Both cases are followed through a stretch: that it begins outside of a text, and inside of one.
    cases = {}
    for name, start in (("outside", 0), ("inside", 1)):
        ends_in_text = (F.col("turned") + start) % 2 == 1
        begins_in_text = (F.col("turned") - F.col("turns").cast("int") + start) % 2 == 1
        change = F.when(begins_in_text, _opened(F.col("value"), True)).otherwise(_opened(F.col("value"), False)) - F.when(ends_in_text, 0).otherwise(1)
        cases[name] = F.struct(F.sum(change).over(place).alias("depth"), ends_in_text.alias("in_text"))
    followed = pieces.withColumn("stretch", F.floor(F.col("ordinal") / _STRETCH)).withColumn("turned", turned).withColumns(cases)
    earlier = Window.partitionBy("file_path").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    last = lambda case: F.max_by(f"{case}.depth", "ordinal").alias(case)
    stretches = followed.groupBy("file_path", "stretch").agg(last("outside"), last("inside"), F.max("turned").alias("turned"))
    stretches = stretches.withColumn("in_text", F.coalesce(F.sum("turned").over(earlier), F.lit(0)) % 2 == 1)
    depth = F.coalesce(F.sum(F.when(F.col("in_text"), F.col("inside")).otherwise(F.col("outside"))).over(earlier), F.lit(0))
    carried = stretches.select("file_path", "stretch", F.col("in_text").alias("began_in_text"), depth.alias("depth_before"))
    case = F.when(F.col("began_in_text"), F.col("inside")).otherwise(F.col("outside"))
    ends = ~case["in_text"] & (case["depth"] + F.col("depth_before") == 1)
    return followed.join(carried, ["file_path", "stretch"]).select("file_path", "stretch", "ordinal", "value", ends.alias("ends"))


def read_json_entries(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Each entry of the JSON objects in ``paths`` as an object of its own: ``entry``, the text ``{"key": {...}}``.

    A file holds one object whose values are objects, of any depth. Entries are read one by one, so only a
    single entry has to fit in a task's memory. Values that aren't objects are left with the entry after them.
    """
    pieces = spark.read.option("lineSep", "}").text(paths).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"), "value", _in_text_after(F.col("value")).alias("turns")
    )
    placed = _with_depths(numbered_records(pieces))
    # An entry is named after the piece that ends the one before it.
    in_stretch = Window.partitionBy("file_path", "stretch").orderBy("ordinal").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("file_path").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    end = F.when(F.col("ends"), F.col("ordinal"))
    carried = placed.groupBy("file_path", "stretch").agg(F.max(end).alias("last")).select("file_path", "stretch", F.max("last").over(earlier).alias("carried"))
    named = placed.withColumn("after", F.max(end).over(in_stretch)).join(carried, ["file_path", "stretch"])
    parts = F.sort_array(F.collect_list(F.struct("ordinal", "value")))
    entries = named.groupBy("file_path", F.coalesce("after", "carried", F.lit(0)).alias("after")).agg(parts.alias("parts"), F.max("ends").alias("whole"))
    text = F.regexp_replace(F.array_join(F.col("parts")["value"], "}"), r"^[\s,{]+", "")
    return entries.filter("whole").select(F.concat(F.lit("{"), text, F.lit("}}")).alias("entry"))
