"""Results of a stream, rewritten whole after every micro-batch, and a pointer to the newest.

Each micro-batch writes its tables under ``batch=<id>``, so a batch that is
retried after a failure replaces its own tables. A small file then names the
newest whole snapshot, and readers open that one alone, however many there are.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession

from pawnstorm.plans.writes import write_tables

POINTER = "_newest"


def _open(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _folder(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/batch={batch_id}"


class SnapshotWriter:
    """Writes the snapshots of one run of a stream.

    ``keep`` is the number of this run's snapshots that stay; by default all
    do. Snapshots of earlier runs are never deleted.
    """

    def __init__(self, out_dir: str, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("keep at least one snapshot")
        self.out_dir, self.keep, self.written = out_dir, keep, deque()

    def write(self, spark: SparkSession, batch_id: int, tables: dict[str, DataFrame]) -> None:
        folder = _folder(self.out_dir, batch_id)
        write_tables({f"{folder}/{name}": table for name, table in tables.items()})
        path, files = _open(spark, f"{self.out_dir}/{POINTER}")
        pointer = files.create(path, True)
        pointer.writeBytes(str(batch_id))
        pointer.close()
        if batch_id not in self.written:
            self.written.append(batch_id)
        while self.keep and len(self.written) > self.keep:
            path, files = _open(spark, _folder(self.out_dir, self.written.popleft()))
            files.delete(path, True)


def newest_snapshot(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest whole snapshot, or None before the first one."""
    path, files = _open(spark, f"{out_dir}/{POINTER}")
    if not files.exists(path):
        return None
    pointer = files.open(path)
    batch_id = pointer.readLine()
    pointer.close()
    return _folder(out_dir, int(batch_id))


def read_snapshot(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """One table of the newest snapshot, or None if there is none yet."""
    folder = newest_snapshot(spark, out_dir)
    return None if folder is None else spark.read.parquet(f"{folder}/{name}")
