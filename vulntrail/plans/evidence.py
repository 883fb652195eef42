"""Jobs that set sightings against branches, the module catalogue and other repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulntrail.functions.dates import earlier_of
from vulntrail.functions.identifiers import extract_ids
from vulntrail.operators.commits import dedup_commits
from vulntrail.operators.common import empty_strings
from vulntrail.operators.logs import log_mentions
from vulntrail.operators.mentions import commit_mentions
from vulntrail.operators.modules import clean_modules, module_ids
from vulntrail.operators.report import first_sightings
from vulntrail.plans.sightings import _sightings
from vulntrail.sources.tables import SIGHTINGS_COLUMNS, Tables


def commits_by_branch_job(spark: SparkSession, root: str) -> DataFrame:
    """Sightings whose commit is on the main branch of its own repository."""
    return _sightings(Tables(spark, root)).filter("in_main_branch").select(*SIGHTINGS_COLUMNS)


def reference_first_seen_lag_job(spark: SparkSession, root: str) -> DataFrame:
    """For each id, the days from its disclosure in the module catalogue to its first sighting."""
    t = Tables(spark, root)
    seen = first_sightings(_sightings(t), shift=False).groupBy("reference").agg(F.min("min_date").alias("first_seen"))
    modules = clean_modules(t.modules).filter("disclosure_date is not null")
    ids = modules.select("disclosure_date", F.explode("references").alias("raw")).select("disclosure_date", F.explode(extract_ids("raw")).alias("reference"))
    disclosed = ids.groupBy("reference").agg(F.min("disclosure_date").alias("disclosure_date"))
    day_seen = F.to_date(F.to_utc_timestamp("first_seen", F.current_timezone()))
    lag = F.date_diff(day_seen, F.to_date("disclosure_date"))
    return seen.filter("first_seen is not null").join(disclosed, "reference").select("reference", "first_seen", "disclosure_date", lag.alias("lag_days"))


def project_lead_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per repository, how many ids it had before all others, alone, and how far it usually trails."""
    t = Tables(spark, root)
    dated = dedup_commits(t.commits).select("project_name", "hash", earlier_of("author_date", "committer_date").alias("date")).filter("date is not null")
    mentions = commit_mentions(t.commits, t.file_changes).select("project_name", "hash", "reference").distinct()
    own = mentions.join(dated, ["project_name", "hash"]).groupBy("project_name", "reference").agg(F.min("date").alias("date"))
    lead = own.groupBy("reference").agg(F.min("date").alias("lead"), F.count(F.lit(1)).alias("projects"))
    lag = (F.unix_micros("date") - F.unix_micros("lead")) / 86_400e6
    return own.join(lead, "reference").groupBy("project_name").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("date") == F.col("lead")).alias("first_ids"),
        F.count_if(F.col("projects") == 1).alias("only_ids"),
        F.median(F.when(F.col("projects") > 1, lag)).alias("median_lag_days"),
    )


def vulnerability_evidence_job(spark: SparkSession, root: str) -> DataFrame:
    """For each id, what mentions it: repositories and commits, since when and until when, and exploit modules.

    Commits come from the commit exports and the raw text logs; one that forks share counts once.
    """
    t = Tables(spark, root)
    date = earlier_of("author_date", "committer_date").alias("date")
    mined = _sightings(t).select("reference", "project_name", "hash", date)
    logged = log_mentions(t.log_records).select(F.col("vul_id").alias("reference"), "project_name", F.col("commit_hash").alias("hash"), date)
    seen = mined.unionByName(logged).groupBy("reference").agg(
        F.array_sort(F.collect_set("project_name")).alias("projects"),
        F.count_distinct("hash").alias("commits"),
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
    )
    covered = module_ids(clean_modules(t.modules), "disclosure_date").groupBy("reference").agg(
        F.count_distinct("module_key").alias("modules"), F.min("disclosure_date").alias("disclosure_date")
    )
    return seen.join(covered, "reference", "full_outer").select(
        "reference",
        F.coalesce("projects", empty_strings()).alias("projects"),
        F.coalesce("commits", F.lit(0)).alias("commits"),
        "first_seen",
        "last_seen",
        F.coalesce("modules", F.lit(0)).alias("modules"),
        "disclosure_date",
    )
