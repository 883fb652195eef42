"""vulntrail: find vulnerability identifiers in commit histories and module catalogues with Spark.

The library is a set of DataFrame -> DataFrame operators (``vulntrail.operators``), readers and
writers (``vulntrail.sources``), column functions (``vulntrail.functions``), end-to-end jobs that
read a folder of tables (``vulntrail.plans``) and a streaming job (``vulntrail.streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
