"""Joining each row with the last fact that was known by then."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_last_fact(
    rows: DataFrame, at: str, facts: DataFrame, fact_order: Sequence[str], bucket, keys: Sequence[str] = ()
) -> DataFrame:
    """Each of ``rows`` as a struct ``row``, with a struct ``fact``: the row of ``facts`` with the same ``keys`` and the
    greatest ``fact_order`` of those whose first order column is at most ``at``. It is NULL if there is none.

    Rows and facts are merged in order rather than joined by range. ``bucket`` maps a value of
    that order to a coarser, rising one, such as a time to its day. Only the rows of one key and bucket
    are sorted together, and the last fact of each bucket is handed on to the later ones. So a key with
    a large share of the rows is spread over as many tasks as it has buckets. Repeated facts change nothing.
    """
    keys = list(keys)
    others = [c for c in facts.columns if c not in (*keys, *fact_order)]
    fact = F.struct(*fact_order, *others)
    known = facts.select(*keys, F.col(fact_order[0]).alias("_at"), fact.alias("_fact"))
    asked = rows.select(*keys, F.col(at).alias("_at"), F.struct("*").alias("_row"))
    merged = known.unionByName(asked, allowMissingColumns=True).withColumn("_bucket", bucket(F.col("_at")))

    days = merged.groupBy(*keys, "_bucket").agg(F.max("_fact").alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = days.select(*keys, "_bucket", F.max("_last").over(earlier).alias("_earlier"))

    # At equal times the fact comes first: it was known by then.
    so_far = Window.partitionBy(*keys, "_bucket").orderBy("_at", F.col("_row").isNotNull())
    found = merged.withColumn("_now", F.max("_fact").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    same: Column = F.lit(True)
    for c in [*keys, "_bucket"]:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    return (
        found.where(F.col("_row").isNotNull())
        .alias("a")
        .join(handed_on.alias("b"), same, "left")
        .select(F.col("_row").alias("row"), F.coalesce("_now", "_earlier").alias("fact"))
    )
