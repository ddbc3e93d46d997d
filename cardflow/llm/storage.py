"""Tables that a job writes to the cluster's shared folder and reads again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardflow.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and return the written copy.

    Later steps then read rows instead of working them out again, also after an
    executor is lost, and Spark plans them with the true size of the table.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
