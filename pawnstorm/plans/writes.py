"""Writing several independent tables at once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

MAX_CONCURRENT_WRITES = 8


def write_tables(tables: dict[str, DataFrame], mode: str = "overwrite") -> None:
    """Write each DataFrame as Parquet to its path, as concurrent Spark jobs.

    The tables are small and independent, so their jobs overlap instead of
    paying each job's fixed start and commit cost one after another. The first
    failure is raised once every write has finished.
    """
    if not tables:
        return
    workers = min(MAX_CONCURRENT_WRITES, len(tables))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(df.write.mode(mode).parquet, path) for path, df in tables.items()]
    for f in futures:
        f.result()
