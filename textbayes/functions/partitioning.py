"""Spreading a scan that arrives in far too few splits over the available cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_gain: int = 4) -> DataFrame:
    """``df`` repartitioned round-robin over all cores if that lets at least
    ``min_gain`` times as many of them work on it.

    A Parquet file is split by row group, so a table written as one large
    row group is read by one task and every expression over it (decoding,
    tokenizing) runs on one core. A table that already keeps a good part of
    the cores busy isn't worth a shuffle of its texts.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * min_gain > cores:
        return df
    return df.repartition(cores)
