"""Keep the sightings table current as commit and file-change exports arrive as files.

Both exports are read as file streams and unioned into one stream of envelopes, so one query with
one checkpoint tracks which files were processed; a restart from that checkpoint processes only
new files. Each micro-batch (``foreachBatch``):

1. appends its commits to a store, and the ids that its changes mention to another; patch text is
   searched here, once, and isn't kept;
2. works out the sightings of the commits it touched from both stores (a commit's changes may arrive in
   a later file than the commit, and mentions of commits not seen yet wait in the store);
3. appends them to the sightings under the batch's number; readers take each commit's newest batch, so
   nothing is rewritten;
4. then advances each project's ``last_run`` checkpoint.

Replaying a batch appends the same rows again under the same number. They count once, so the table
does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vulntrail.operators.commits import COMMIT_KEY
from vulntrail.operators.common import near_keys_of
from vulntrail.operators.mentions import sightings_of
from vulntrail.sources.mention_store import MentionStore
from vulntrail.sources.tables import SCHEMAS, SIGHTINGS_COLUMNS, SIGHTINGS_SCHEMA
from vulntrail.sources.versioned import VersionedTable

CHECKPOINT_SCHEMA = "project_name string, hash string, commit_seq bigint"


def _envelopes(spark: SparkSession, commits_dir: str, changes_dir: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    commits = reader.schema(SCHEMAS["commits"]).parquet(commits_dir)
    changes = reader.schema(SCHEMAS["file_changes"]).parquet(changes_dir)
    as_commit = commits.select(
        F.lit("commit").alias("kind"),
        F.struct(*StructType.fromDDL(SCHEMAS["commits"]).fieldNames()).alias("commit"),
        F.lit(None).cast(_ddl_struct(SCHEMAS["file_changes"])).alias("change"),
    )
    as_change = changes.select(
        F.lit("change").alias("kind"),
        F.lit(None).cast(_ddl_struct(SCHEMAS["commits"])).alias("commit"),
        F.struct(*StructType.fromDDL(SCHEMAS["file_changes"]).fieldNames()).alias("change"),
    )
    return as_commit.unionByName(as_change)


def _ddl_struct(ddl: str) -> str:
    return StructType.fromDDL(ddl).simpleString()


class SightingsStream:
    """State of the streaming job under ``state_dir`` and the static tables it joins with."""

    def __init__(self, spark: SparkSession, state_dir: str, branch_commits: DataFrame, sources: DataFrame):
        self.spark = spark
        state = state_dir.rstrip("/")
        self.branch_commits = branch_commits
        self.sources = sources
        self.commits, self.sightings = f"{state}/commits", f"{state}/sightings"
        self.mentions = MentionStore(spark, f"{state}/mentions")
        self.checkpoints = VersionedTable(spark, f"{state}/checkpoints")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("bigint").alias("batch")
        arrived = batch.filter(F.col("kind") == "commit").select("commit.*", number)
        arrived.write.mode("append").partitionBy("batch").parquet(self.commits)
        commits = self.spark.read.schema(f"{SCHEMAS['commits']}, batch bigint").parquet(self.commits)
        self.mentions.add(batch.filter(F.col("kind") == "change").select("change.*"), commits, batch_id)
        mentions = self.mentions.read()

        of_batch = F.col("batch") == batch_id
        touched = commits.filter(of_batch).select(*COMMIT_KEY).unionByName(mentions.filter(of_batch).select(*COMMIT_KEY)).distinct()
        known, found = (near_keys_of(df.drop("batch"), touched, COMMIT_KEY).join(touched, COMMIT_KEY, "left_semi") for df in (commits, mentions))
        fresh = sightings_of(known, found, self.branch_commits, self.sources)
        # A row without an id marks each touched commit, also one that no longer has any.
        rows = fresh.unionByName(touched, allowMissingColumns=True).select(*SIGHTINGS_COLUMNS, number)
        rows.write.mode("append").partitionBy("batch").parquet(self.sightings)
        self._advance(commits.filter(of_batch))

    def _advance(self, arrived: DataFrame) -> None:
        """Move each project's checkpoint to its newest commit so far."""
        newest = arrived.select("project_name", "hash", "commit_seq")
        if self.checkpoints.exists():
            newest = newest.unionByName(self.checkpoints.read(CHECKPOINT_SCHEMA))
        last = newest.groupBy("project_name").agg(F.max_by("hash", "commit_seq").alias("hash"), F.max("commit_seq").alias("commit_seq"))
        self.checkpoints.write(last)

    def run(
        self,
        commits_dir: str,
        changes_dir: str,
        checkpoint_location: str,
        files_per_trigger: int | None = None,
    ) -> None:
        """Process every file present now (``availableNow``) and stop; rerun to pick up more."""
        stream = _envelopes(self.spark, commits_dir, changes_dir, files_per_trigger)
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint_location)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def current(self) -> DataFrame:
        """The sightings table: for each commit, what its newest batch found."""
        stored = self.spark.read.schema(f"{SIGHTINGS_SCHEMA}, batch bigint").parquet(self.sightings)
        newest = stored.groupBy(*COMMIT_KEY).agg(F.max("batch").alias("batch"))
        rows = stored.filter("reference is not null").join(newest, [*COMMIT_KEY, "batch"], "left_semi")
        # A commit's rows stay together: they repeat its message, which then takes little room in the shuffle.
        return rows.drop("batch").repartition(*COMMIT_KEY).dropDuplicates([*COMMIT_KEY, "reference", "fpath"])
