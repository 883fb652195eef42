"""Quality rules: a table of thresholds that becomes one projection over the texts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulntrail.llm.sql_text import let, run_hashes, text_words

REPEAT_DOUBLINGS = 3
REPEAT_WORDS = 1 << REPEAT_DOUBLINGS  # words of a window that counts as repeated

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on be by this are from or an "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine "
    "le la les et des en un du une est pour que qui dans par pas au avec de "
    "el los las y del se una con su por no al es lo como"
).split()


class Threshold(NamedTuple):
    """A measure must lie between two bounds, in texts of at least some words."""

    measure: str
    least: float
    most: float
    words: int = 1


# Bounds that ordinary prose keeps in each of the four languages.
THRESHOLDS = (
    Threshold("n_words", 20, float("inf"), 0),
    Threshold("repeated_share", 0, 0.30),
    Threshold("word_length", 2, 14),
    Threshold("symbols_per_word", 0, 0.25),
    Threshold("duplicate_line_share", 0, 0.30),
    Threshold("stop_word_share", 0.05, 1, 100),
)
BASE = THRESHOLDS[:2]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``REPEAT_WORDS`` words which the text holds more than once."""
    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"]))
        starts = let(placed, lambda s: F.sort_array(F.transform(F.filter(twice(s), lambda x: x.isNotNull()), lambda x: x["i"])))
        width = lambda s: F.aggregate(
            F.transform(s, lambda p, j: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get(s, j + 1) - p, F.lit(REPEAT_WORDS)))), F.lit(0).cast("bigint"), lambda a, b: a + b
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(let(starts, width))

    return let(run_hashes(words, REPEAT_DOUBLINGS), covered)


def _measures(text: Column, words: Column) -> Column:
    """What the thresholds are about, and the counts behind it."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("bigint").alias("n_symbols"),
        F.size(lines).cast("bigint").alias("n_lines"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: w.isin(sorted(set(STOP_WORDS))))).cast("bigint").alias("n_stop_words"),
    )


def judged_texts(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Each row of ``docs`` with its counts, ``base_failed`` and ``kept``.

    ``base_failed`` is true where length or repetition breaks its bound, ``kept`` where all
    thresholds hold. Null counts as empty, which has too few words.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", let(text, lambda t: let(text_words(t), lambda w: _measures(t, w))).alias("m")).select("doc_id", "m.*")
    words = F.greatest(F.col("n_words"), F.lit(1))
    measures = {
        "n_words": F.col("n_words"),
        "repeated_share": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "stop_word_share": F.col("n_stop_words") / words,
    }

    def broken(rules: tuple[Threshold, ...]) -> Column:
        out = F.lit(False)
        for r in rules:
            out = out | ((F.col("n_words") >= r.words) & ~measures[r.measure].between(r.least, r.most))
        return out

    return counted.withColumn("base_failed", broken(BASE)).withColumn("kept", ~broken((*BASE, *thresholds)))
