"""Keeping every core busy when a source gives fewer splits than there are cores.

A Parquet file is split by row groups; a small file with one row group is read by one task,
and every expensive per-row step after it (XML decoding above all) would then run on one core.
``spread`` redistributes such a narrow input round-robin over the default parallelism.  On a
large input the scan already has more splits than cores and ``spread`` changes nothing, so it
never adds a shuffle where parallelism is already there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` repartitioned over all cores when it has fewer partitions than cores (batch only)."""
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
