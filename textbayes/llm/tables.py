"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from textbayes.session import new_output_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared folder and read
    back: computed once, and still there when an executor is lost."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
