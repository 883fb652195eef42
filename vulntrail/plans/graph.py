"""Jobs over the commit graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulntrail.operators.graph import reachable_since
from vulntrail.operators.tags import LAST_RUN
from vulntrail.session import new_run_dir
from vulntrail.sources.tables import Tables


def reachable_since_checkpoint_job(spark: SparkSession, root: str) -> DataFrame:
    """Commits reachable from each project's HEAD but not from its ``last_run`` checkpoint."""
    t = Tables(spark, root)
    return reachable_since(t.commits, t.repo_tags, new_run_dir(spark, "reachability"), LAST_RUN)
