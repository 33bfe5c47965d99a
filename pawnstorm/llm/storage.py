"""Tables in a tables folder, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.plans.workspace import new_workspace


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The whole Parquet table ``name`` of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


#: Lets Spark delete a query's shuffle files as soon as the query ends.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Intermediate tables of one job run, written where every executor can read them.

    A written table cuts the lineage: an executor lost later costs a reread,
    not a recomputation. ``drop`` removes a table that is no longer needed;
    tables that a lazy result still reads are left to the owner of the folder.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_workspace(spark, name)
        self.count = 0
        self.paths: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return a DataFrame that reads it back.

        The table replaces the shuffle files of the work so far, so those are released.
        """
        path = f"{self.folder}/{self.count}"
        self.count += 1
        conf = self.spark.conf
        before = conf.get(RELEASE_SHUFFLES, None)
        conf.set(RELEASE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            conf.set(RELEASE_SHUFFLES, before) if before else conf.unset(RELEASE_SHUFFLES)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that ``save`` of this object wrote."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(stored)))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def kept_in_worker(key: str, make: Callable[[], object]) -> object:
    """``make()``, called once in each Python worker and then kept for its later tasks.

    Functions of this subpackage reach the workers anew with every task, so
    their own module's globals would not last.
    """
    store = vars(sys.modules.setdefault("pawnstorm_worker", ModuleType("pawnstorm_worker")))
    if key not in store:
        store[key] = make()
    return store[key]


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row even where a lambda inside ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
