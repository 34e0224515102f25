"""What each run of a repeated job wrote, and which runs are finished.

A run writes its tables into a folder of its own and is then entered in a ledger. A run that
stopped half way isn't in the ledger; when repeated, it replaces what it had written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class RunLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def finished(self) -> list[int]:
        """Finished runs in ascending order."""
        return self._entered("run")

    def steps(self) -> list[int]:
        """The last run of each finished step in ascending order."""
        return self._entered("coalesce(step, run) AS run")

    def _entered(self, column: str) -> list[int]:
        try:
            runs = self.spark.read.schema("run bigint, step bigint").parquet(f"{self.root}/finished")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # no run finished yet
                return []
            raise
        return sorted({row["run"] for row in runs.selectExpr(column).collect()})

    def write(self, run: int, name: str, table: DataFrame) -> None:
        table.write.mode("overwrite").parquet(f"{self.root}/{name}/run-{run}")

    def read(self, name: str, runs: list[int], schema: str) -> DataFrame:
        """The tables called ``name`` of the given runs, as one."""
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{name}/run-{run}" for run in runs])

    def finish(self, run: int, with_runs: Sequence[int] = ()) -> None:
        """Enter ``run`` as finished, and ``with_runs``, whose tables were written with its own."""
        entries = self.spark.createDataFrame([(r, run) for r in (*with_runs, run)], "run bigint, step bigint")
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/finished")
