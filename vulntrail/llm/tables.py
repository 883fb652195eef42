"""Reading the corpus tables, storing intermediate results, and bounded training samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulntrail.session import new_run_dir

TEXTS_AT_A_TIME = 500


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def batch_rows(spark: SparkSession, rows: int) -> None:
    """How many rows Python workers get at a time from now on; fewer take less memory for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def stored(df: DataFrame, kind: str, folders_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    ``folders_by`` names columns by whose values the rows are parted, so that a reader of one value finds them alone.

    Later steps start from those files, so a lost executor repeats one step and nothing is
    computed twice.
    """
    path = f"{new_run_dir(df.sparkSession, kind)}/rows"
    df.write.partitionBy(*folders_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, folds: int, held_out: int) -> DataFrame:
    """Texts of at most ``size`` labelled documents outside the held-out fold: ``text, label``.

    The documents are those with the smallest hashed ids, so a rerun takes the same ones. At most
    ``size`` pairs of numbers are broadcast; texts stay where they are read.
    """
    chosen = (
        labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), folds) != held_out))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
