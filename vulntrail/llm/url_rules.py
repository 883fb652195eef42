"""Allow and block rules for URLs, found by hashed host endings and path beginnings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
DEFAULT = "allow"  # of URLs that no rule fits
PREFIX = 8  # hex digits of a digest that the join compares first


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z as a-z."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("/"), path), 256)


def judged_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """Each row of ``pages`` (``page_id, url``) with ``host, path, rule, verdict``.

    ``rules``: ``verdict, host, path``. A rule fits its host and all subdomains where the URL's path
    starts with the rule's. Each URL is expanded into the combinations of a host ending and a path
    beginning whose numbers of labels and characters some rule has; these are bounded by the
    lengths of hosts and paths, not by the number of rules or URLs. Expansions meet the rules that have the same
    short digest prefix, and the full digest then confirms one of them. The longest rule wins, then the longer
    host, then ``block``. Every URL is looked up once, however many pages have it. Null or broken
    URLs have an empty host and path and get the default.
    """
    found = F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"), "verdict", F.concat("host", "path").alias("rule"))
    hashed = rules.groupBy(_digest(F.col("host"), F.col("path")).alias("digest")).agg(F.max(found).alias("found"))
    known = hashed.groupBy(F.substring("digest", 1, PREFIX).alias("short")).agg(F.collect_list(F.struct("digest", "found")).alias("rules"))
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    named = urls.filter("host <> ''")
    table = F.array(*(F.struct(F.lit(s.labels).alias("labels"), F.lit(s.length).alias("length")) for s in shapes))
    fits = F.filter(table, lambda s: (F.size(F.split("host", r"\.")) >= s["labels"]) & (F.length("path") >= s["length"]))
    ending = lambda s: F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"])
    wanted = F.transform(fits, lambda s: _digest(ending(s), F.left("path", s["length"])))
    distinct = named.select("host", "path").distinct()
    expanded = distinct.select("host", "path", F.explode(wanted).alias("wanted")) if shapes else distinct.withColumn("wanted", F.lit("")).limit(0)
    candidates = expanded.join(known, F.substring("wanted", 1, PREFIX) == F.col("short"))
    confirmed = F.filter("rules", lambda r: r["digest"] == F.col("wanted"))
    best = candidates.select("host", "path", F.explode(confirmed).alias("r")).groupBy("host", "path").agg(F.max("r.found").alias("found"))
    judged = named.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict")
    )
    nameless = urls.filter("host = ''").select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    return judged.unionByName(nameless)


def rule_table(spark, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")
