"""Tables that operators write in the shared folder and read again."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shopkeep.session import new_run_dir
from shopkeep.sources.durable import written


def committed_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run in the shared checkpoint folder."""
    return new_run_dir(spark, name)


__all__ = ["committed_table", "work_dir", "written"]
