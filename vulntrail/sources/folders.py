"""Moving finished output to its final name, on whatever storage the path is."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _storage(spark: SparkSession, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def put_in_place(spark: SparkSession, written: str, target: str, aside: str) -> None:
    """Give ``written`` the name ``target``. What had that name before is kept under the name ``aside``."""
    for source, name in ((target, aside), (written, target)):
        storage, origin = _storage(spark, source)
        if source == target and not storage.exists(origin):
            continue
        _, place = _storage(spark, name)
        storage.mkdirs(place.getParent())
        if not storage.rename(origin, place):
            raise OSError(f"could not move {source} to {name}")


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders right under ``path``."""
    storage, location = _storage(spark, path)
    return [s.getPath().getName() for s in storage.listStatus(location) if s.isDirectory()]
