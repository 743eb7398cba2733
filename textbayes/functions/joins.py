"""Join helpers that broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a class-sized table may have and still be broadcast. Class
# tables hold one row per class (and per model, when several models are
# fitted at once); a few hundred thousand short rows stay well under the
# broadcast size limit.
MAX_BROADCAST_ROWS = 200_000

# Largest class list attached to every document as a literal array. A longer
# one is sent to the tasks as a table of one row.
MAX_LITERAL_CLASSES = 10_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    Counting runs the (small) plan once; above the bound the join falls back
    to whatever Catalyst and adaptive execution choose, usually a shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def small_table(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """``df`` computed once and kept as a broadcast local table when it has
    at most ``max_rows`` rows (one per class, say), so that the plans reading
    it neither recompute nor re-plan it. A larger ``df`` is returned as it
    is and joined the ordinary way."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def pair_with_classes(
    docs: DataFrame, classes: DataFrame, keys: list[str], max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Every document with every class of its model.

    ``keys`` name the model a row belongs to (several models fitted in one
    job): documents meet their model's classes through an equi-join on the
    keys, with the class side broadcast when its size allows. A single
    model's class table, one row per class and checked to be small, is
    attached to each document as an array and exploded, so no join is
    needed at all.
    """
    if keys:
        return docs.join(broadcast_if_small(classes, max_rows), keys)
    rows = classes.limit(MAX_LITERAL_CLASSES + 1).collect()
    fields = classes.schema.fields
    if len(rows) > MAX_LITERAL_CLASSES:
        listed = classes.agg(F.collect_list(F.struct(*classes.columns)).alias("_classes"))
        return docs.crossJoin(listed).select(*docs.columns, F.inline("_classes"))
    literal = F.array(
        *[F.struct(*[F.lit(r[f.name]).cast(f.dataType).alias(f.name) for f in fields]) for r in rows]
    ).cast(f"array<{classes.schema.simpleString()}>")
    return docs.withColumn("_class", F.explode(literal)).select(
        *docs.columns, *[F.col(f"_class.{f.name}").alias(f.name) for f in fields]
    )
