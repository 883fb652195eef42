"""A store of the vulnerability ids that added lines mention, each line searched once, when it arrives.

Later runs read these narrow rows instead of the patch text. Rows are appended under the number of
the run or stream batch that found them; a commit's changes never change, so what was found stays true,
and rows that a repeated run appends again count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from vulntrail.operators.commits import COMMIT_KEY, commit_keys
from vulntrail.operators.mentions import line_hits

ROWS_SCHEMA = "project_name string, hash string, commit_seq bigint, reference string, fpath string, batch bigint"
FILES_SCHEMA = "file_path string, modified timestamp, batch bigint"
_NEW = ["file_path", "modified"]


class MentionStore:
    """Mentions under ``<root>/rows`` and the searched export files under ``<root>/files``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows, self.files = f"{root}/rows", f"{root}/files"

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:  # nothing stored yet
            return self.spark.createDataFrame([], schema)

    def add(self, file_changes: DataFrame, commits: DataFrame, batch: int) -> None:
        """Search the added lines of ``file_changes`` and append what they mention under ``batch``.

        Rows are stored by project and place in history, as far as ``commits`` tells it, so that readers
        of a part skip the rest.
        """
        found = line_hits(file_changes).distinct().join(commit_keys(commits), COMMIT_KEY, "left")
        ordered = found.withColumn("batch", F.lit(batch).cast("bigint")).orderBy("project_name", "commit_seq")
        ordered.write.mode("append").partitionBy("batch").parquet(self.rows)

    def add_new_files(self, file_changes: DataFrame, commits: DataFrame) -> None:
        """Search those files of the export ``file_changes`` that no earlier run has searched.

        ``file_changes`` is read from files. One that was written anew since counts as new. The names of
        new files go through the driver, which lists them anyway. They are marked as searched
        last, so a run that stops before is repeated.
        """
        listed = file_changes.select(F.col("_metadata.file_path"), F.col("_metadata.file_modification_time").alias("modified")).distinct()
        searched = self._read(self.files, FILES_SCHEMA)
        new = listed.join(searched, _NEW, "left_anti").collect()
        if not new:
            return
        last = searched.agg(F.max("batch")).first()[0]
        unread = file_changes if last is None else file_changes.filter(F.col("_metadata.file_path").isin([f.file_path for f in new]))
        batch = (last or 0) + 1
        self.add(unread, commits, batch)
        marks = self.spark.createDataFrame([(*f, batch) for f in new], FILES_SCHEMA)
        marks.coalesce(1).write.mode("append").parquet(self.files)

    def read(self, after: DataFrame | None = None) -> DataFrame:
        """The stored mentions, with repeats: ``project_name, hash, reference, fpath, batch``.

        ``after`` names a ``checkpoint_seq`` for some projects; their rows up to it are skipped, except those
        of commits whose place wasn't known. There is at most one checkpoint for each configured
        repository, and the filter on them reaches the Parquet scan.
        """
        stored = self._read(self.rows, ROWS_SCHEMA)
        marks = after.filter("checkpoint_seq is not null").select("project_name", "checkpoint_seq").collect() if after else []
        if marks:
            seq, project = F.col("commit_seq"), F.col("project_name")
            later = [(project == m.project_name) & (seq > m.checkpoint_seq) for m in marks]
            stored = stored.filter(reduce(lambda a, b: a | b, later, seq.isNull() | ~project.isin([m.project_name for m in marks])))
        return stored.drop("commit_seq")
