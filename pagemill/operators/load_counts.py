"""Counting rows by file while they are written, so that a load needs no second scan for its report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class FileCounts:
    """Rows of each file that meet some conditions, counted as the rows pass by.

    Write ``rows`` with nothing but column selections in between. The counts then belong to the tasks that write, and Spark
    takes them once for each part of the table, also when a lost executor makes it repeat a task.
    Every row is held against one counter for each file and condition, so ``files`` should be few and large.
    """

    def __init__(self, rows: DataFrame, files: list[str], **conditions: Column) -> None:
        self._numbers = {name: k for k, name in enumerate(files)}
        self._seen = Observation()
        counters = [
            F.count_if((F.col("file_name") == F.lit(name)) & condition).alias(f"{what}_{k}")
            for name, k in self._numbers.items() for what, condition in conditions.items()
        ]
        self.rows = rows.observe(self._seen, F.count(F.lit(1)).alias("rows"), *counters)

    def of(self, what: str, file: str) -> int:
        """The count for one file; waits until ``rows`` have been written."""
        return self._seen.get.get(f"{what}_{self._numbers[file]}", 0)
