"""Percent shares rounded to one decimal, halves to even on the tenth."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_of(count, total) -> Column:
    """count / total * 100 rounded to one decimal, ties to even (1 of 16 is 6.2).

    ``rint`` rounds half to even on the scaled double, which is what a
    dataframe ``round(1)`` does; Spark's ``round`` would round half up.
    """
    c = F.col(count) if isinstance(count, str) else count
    t = F.col(total) if isinstance(total, str) else total
    return F.rint(c / t * 100 * 10) / 10
