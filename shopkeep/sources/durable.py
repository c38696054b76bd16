"""Small durable records on the shared file system: markers that say a step finished.

A step writes its data first and its marker last, so a reader that finds the marker
finds the data complete. A folder written by one Spark job is its own marker: the job
commit writes ``_SUCCESS`` after all the data. Markers that carry a payload are one-row
JSON folders written through Spark, which works on any file system Spark can write to.
Only a path that Spark reports as not found counts as never written; any other failure
is raised, so that a passing fault cannot make finished work look undone.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written once as ``folder/name`` and read back.

    This cuts the lineage, so a lost executor costs no more than reading the files again, and
    it drops the partitioning of ``df``, so that adaptive execution can split a hot key when
    the rows are joined next (it leaves a join alone whose other side is already grouped)."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    spark.createDataFrame([{"payload": json.dumps(payload)}]).coalesce(1).write.mode("overwrite").json(path)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a folder written by a Spark job was committed (its ``_SUCCESS`` file
    exists). Resolving the file lists it but runs no job, on any file system."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """The payload of a marker, or None when it was never written or not finished."""
    if not committed(spark, path):
        return None
    return json.loads(spark.read.schema("payload string").json(path).first()["payload"])
