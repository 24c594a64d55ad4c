"""Keeping intermediate results where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from subfunnel.workspace import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the cluster's checkpoint folder, with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """As :func:`stored`, but as compressed columns of known size, so that texts take less room and small results are broadcast."""
    path = f"{shared_dir(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
