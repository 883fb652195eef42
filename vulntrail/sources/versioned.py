"""A table stored as immutable versions with a manifest that names the current one.

Overwriting a Parquet path that the same job reads fails and can lose the data, so a new result is
always written to a new version folder first; only after that write has committed is a row appended
to the manifest, which switches readers to it. A crash between the two leaves the previous version
current, and a rerun writes a fresh version, so replays are safe.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MANIFEST_SCHEMA = "version bigint, path string, written_at timestamp"


class VersionedTable:
    """Versions under ``<root>/v<version>-<id>``; manifest rows under ``<root>/_manifest``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest = f"{self.root}/_manifest"

    def _latest(self):
        try:
            rows = (
                self.spark.read.schema(MANIFEST_SCHEMA)
                .parquet(self.manifest)
                .orderBy(F.col("version").desc())
                .limit(1)
                .collect()
            )
        except AnalysisException:
            return None
        return rows[0] if rows else None

    def current_path(self) -> str | None:
        latest = self._latest()
        return latest.path if latest else None

    def current_version(self) -> int:
        latest = self._latest()
        return latest.version if latest else 0

    def exists(self) -> bool:
        return self._latest() is not None

    def read(self, schema: str | None = None) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(path)

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version, then switch the manifest to it. Returns its path."""
        version = self.current_version() + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        entry = self.spark.createDataFrame(
            [(version, path, dt.datetime.now(dt.timezone.utc))], MANIFEST_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.manifest)
        return path
