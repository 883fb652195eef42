"""From raw documents to training tokens: five stages, each over all that the one before kept.

A stage is a function of the session, the documents and the folder of the other tables. Its result is
written as Parquet and read again by the next. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulntrail.llm import byte_bpe, line_quality, mixing, near_copies, personal_data
from vulntrail.llm.jobs import ranks_path
from vulntrail.llm.tables import TEXTS_AT_A_TIME, batch_rows, read_table, stored


def drop_poor_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them where no labels tell good from bad."""
    batch_rows(spark, TEXTS_AT_A_TIME)
    field = line_quality.fit_line_field(docs, read_table(spark, tables_dir, "labels"))
    if isinstance(field, float):
        return docs
    return docs.filter(line_quality.quality_column(field)(F.col("text").cast("binary")) >= line_quality.ACCEPT)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    batch_rows(spark, TEXTS_AT_A_TIME)
    return near_copies.without_near_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the text."""
    batch_rows(spark, TEXTS_AT_A_TIME)
    redacted = personal_data.redacted_column(personal_data.fit_signatures(docs))
    changed = docs.withColumn("text", redacted("text"))
    return changed.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, which may be never."""
    taken = mixing.mixed(docs).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.col("doc_id").alias("id"))  # columns may have any names
    each = F.explode(F.sequence(F.lit(1), taken["copies"])).alias("copy")
    return rows.join(taken, rows["id"].eqNullSafe(taken["doc_id"])).select("row", each).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, packed as little-endian unsigned 32-bit integers."""
    batch_rows(spark, TEXTS_AT_A_TIME)
    tokens = byte_bpe.token_column(spark, ranks_path())
    return docs.select("doc_id", "lang", "source", tokens("text").alias("t")).select("doc_id", "lang", "source", "t.*")


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the tokens of what they keep."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
