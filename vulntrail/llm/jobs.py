"""Jobs over the corpus tables, each a function of the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulntrail.llm import byte_bpe, language_model, line_quality, mixing, near_copies, periodic_runs, personal_data, severity, syncmers, text_rules, top_scores, url_rules
from vulntrail.llm.tables import TEXTS_AT_A_TIME, batch_rows, fold, read_table
from vulntrail.llm.vectors import whole_vectors

RANKS = "byte_bpe_50k.tiktoken"
MODEL_FOLDS, MODEL_HELD_OUT = 7, 2


def ranks_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document from 0 to 1, learnt outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    field = line_quality.fit_line_field(docs, read_table(spark, tables_dir, "labels"))
    score = line_quality.quality_column(field)(F.col("text").cast("binary"))
    held_out = fold(F.col("doc_id"), line_quality.FOLDS) == line_quality.HELD_OUT
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= line_quality.ACCEPT).cast("int"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data: counts, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = personal_data.spans_column(personal_data.fit_signatures(docs))
    spans = docs.select("doc_id", found("text").alias("all"))
    of_kind = lambda kind: F.size(F.filter("all", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("all", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return spans.select(
        "doc_id",
        *map(of_kind, personal_data.BASE_KINDS),
        F.sha2(personal_data.joined_spans(base), 256).alias("base_sha256"),
        personal_data.joined_spans(F.col("all")).alias("spans"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with set source weights takes."""
    return mixing.mixed(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return url_rules.judged_urls(read_table(spark, tables_dir, "pages"), url_rules.rule_table(spark))


def near_copies_by_simhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near copies."""
    groups = near_copies.near_copy_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    batch_rows(spark, TEXTS_AT_A_TIME)
    return docs.select("doc_id", byte_bpe.round_trip_column(spark, ranks_path())("text").alias("t")).select("doc_id", "t.*")


def fingerprint_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they and the next document's are."""
    pairs = syncmers.spliced_with_next(read_table(spark, tables_dir, "documents"))
    anchors = [syncmers.numbered_anchors(F.col(text)).alias(name) for name, text in (("own", "text"), ("edited", "spliced"), ("next", "next_text"))]
    pairs = pairs.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("spliced", 256).alias("edited_sha256"), *anchors)
    return pairs.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        syncmers.written(F.col("own")).alias("fingerprint"),
        syncmers.written(F.col("edited")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        syncmers.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of each document under a unigram and a recurrent model, learnt outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    batch_rows(spark, 10_000)  # documents are scored side by side
    held_out = fold(F.col("doc_id"), MODEL_FOLDS) == MODEL_HELD_OUT
    training = docs.filter(~held_out)
    counts = language_model.stored(language_model.word_counts(training), "word_counts")
    lexicon, model = language_model.fit_language_model(training, counts)
    scored = language_model.scored_documents(docs, counts, lexicon, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(lexicon.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts behind the quality rules for each document, and whether it keeps them."""
    judged = text_rules.judged_texts(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected severity of each document's toxicity, its grade, and whether it counts as toxic."""
    docs = read_table(spark, tables_dir, "documents")
    model = severity.fit_severity(docs, read_table(spark, tables_dir, "labels"))
    graded = docs.select("doc_id", severity.severity_column(model)(F.col("text").cast("binary")).alias("s")).select("doc_id", "s.*")
    return graded.withColumn("toxic", (F.col("grade") > 0).cast("int"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of each text (``doc_id, text``): their number, the longest, a digest of all, and one of the text without repeats."""
    batch_rows(docs.sparkSession, TEXTS_AT_A_TIME)
    found = docs.select("doc_id", periodic_runs.collapsed_runs("text").alias("t")).select("doc_id", "t.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.shorter")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product with each twentieth vector, in steps of 1/64 for each component."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"), 64)
    return top_scores.top_scores(vectors.filter("vec_id % 20 = 0"), vectors, 20)


# What best_matches returns (DuckDB, tables registered as views under their names).
BEST_MATCHES_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
  FROM v q JOIN v c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20"""
