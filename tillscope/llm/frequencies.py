"""The frequent part of a table of counts, bounded in size, for tasks to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS_PER_DOUBLING = 8


def frequent_rows(counts: DataFrame, most: int, n: str = "n") -> DataFrame:
    """Rows with the highest counts, at most ``most`` of them.

    Counts are told apart in steps of a tenth or so, and a step is taken as a whole or
    not at all, so the driver sees one number per step and nothing is sorted.
    """
    step = F.floor(F.log2(F.col(n)) * STEPS_PER_DOUBLING)
    sizes = sorted(counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("rows")).collect(), reverse=True)
    lowest, room = None, most
    for size in sizes:
        room -= size.rows
        if room < 0:
            break
        lowest = size.step
    return counts.where(F.lit(False) if lowest is None else step >= lowest)
