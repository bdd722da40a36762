"""Intermediate results as written tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from formline.sources.store import new_version_id, shared_folder


def new_folder(df: DataFrame, name: str) -> str:
    return f"{shared_folder(df.sparkSession)}/formline-llm/{name}/{new_version_id()}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps start from the files, so a lost executor costs only the tasks
    it was running, and nothing above this point is computed twice.
    """
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
