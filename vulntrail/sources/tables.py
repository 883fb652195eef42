"""Declared schemas of the input tables and a reader that applies them.

Tables live as ``<root>/<name>.parquet``. Reading with a declared schema keeps column types stable
across exports and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PERSON = "struct<name:string,email:string>"
LINES = "array<struct<line_no:int,text:string>>"

SCHEMAS = {
    "repo_sources": (
        "project_name string, repo_id bigint, project_path string, data_source string, "
        "main_branch string, outfile_basename string"
    ),
    "commits": (
        f"project_name string, commit_seq bigint, hash string, msg string, author {PERSON}, "
        f"author_date timestamp, author_timezone int, committer {PERSON}, committer_date timestamp, "
        "committer_timezone int, merge boolean, parents array<string>"
    ),
    "file_changes": (
        f"project_name string, hash string, old_path string, new_path string, change_type string, "
        f"added {LINES}, deleted {LINES}, removed int"
    ),
    "branch_commits": "project_name string, branch string, is_main boolean, hash string",
    "repo_tags": "project_name string, tag_name string, hash string, tagged_at timestamp",
    "modules": (
        "module_key string, name string, fullname string, type string, rank int, "
        "disclosure_date string, mod_time string, path string, description string, "
        "references array<string>"
    ),
    "log_records": "record_id bigint, project_name string, export_file string, body string",
}

# Columns of the sightings table, in the order the mining job writes them.
SIGHTINGS_COLUMNS = [
    "project_name", "hash", "reference", "fpath", "msg", "author_date", "author_timezone",
    "committer_date", "committer_timezone", "branches", "in_main_branch", "merge", "parents",
    "project_path", "data_source", "author_name", "author_email", "committer_name",
    "committer_email",
]

SIGHTINGS_SCHEMA = (
    "project_name string, hash string, reference string, fpath string, msg string, "
    "author_date timestamp, author_timezone int, committer_date timestamp, committer_timezone int, "
    "branches array<string>, in_main_branch boolean, merge boolean, parents array<string>, "
    "project_path string, data_source string, author_name string, author_email string, "
    "committer_name string, committer_email string"
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
