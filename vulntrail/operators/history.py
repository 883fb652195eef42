"""Merging a new batch of sightings into stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulntrail.operators.commits import COMMIT_KEY
from vulntrail.operators.common import first_per_group, near_keys_of
from vulntrail.sources.tables import SIGHTINGS_COLUMNS

# Columns that may change between runs of the same sighting; all others identify it.
VOLATILE = ["branches", "parents"]
IDENTITY = [c for c in SIGHTINGS_COLUMNS if c not in VOLATILE]


def merge_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Union of stored and new sightings; rows equal on every other column are one row.

    The new row's ``branches`` and ``parents`` win. Dates compare as instants. Merging the same
    batch twice gives the same table as merging it once.

    Only stored rows of the batch's commits, and a few others whose hashes collide with theirs, are compared with
    it. The others go to the result as they are and aren't shuffled, so ``history`` should hold each
    sighting once, as every merge leaves it.
    """
    old, new = history.select(*SIGHTINGS_COLUMNS), batch.select(*SIGHTINGS_COLUMNS)
    compared = near_keys_of(old, new, COMMIT_KEY).withColumn("__new", F.lit(0)).unionByName(new.withColumn("__new", F.lit(1)))
    order = [F.col("__new").desc(), F.col("branches").asc(), F.col("parents").asc()]
    # A commit's rows stay together: they repeat its message, which then takes little room in the shuffle.
    merged = first_per_group(compared.repartition(*COMMIT_KEY), IDENTITY, order).drop("__new")
    return near_keys_of(old, new, COMMIT_KEY, "left_anti").unionByName(merged)
