"""Weekly changes of the vocabulary of each feed, and the week of a lasting change.

Two measures are taken from one table of token counts per feed and week:

* the distance of a week to all earlier ones: the square root of the Jensen-Shannon
  divergence (base 2) of their token shares;
* how well a token tells whether it was sent before a week or from then on: the mutual information of token
  and side, as a share of what there is to know about the side. It's 1 if no token is on
  both sides and 0 if both have equal shares.

A few documents on different subjects look like a change too. So the second measure is also taken with
documents dealt out to the weeks by a hash of their keys. A change has to stand out from that.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textbayes.functions.joins import broadcast_if_small
from textbayes.functions.ranking import hash_fraction
from textbayes.functions.text import tokenize
from textbayes.operators.feed import utc_day

# What a side of a change needs, and by how much it has to stand out.
LEAST_WEEKS = 4
LEAST_TOKENS = 1000
MARGIN = 0.15

FEED_WEEK = ["feed", "week"]


def _x_log_x(x: Column) -> Column:
    return F.when(x > 0, x * F.log(F.greatest(x, F.lit(1)).cast("double"))).otherwise(0.0)


def _weekly(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy(*FEED_WEEK, "token").agg(F.sum("n").alias("n"))


def _distances(counts: DataFrame) -> DataFrame:
    """(feed, week, n_tokens, distance) from the weekly counts.

    Only tokens of the week itself are looked at: what earlier weeks have besides
    adds half its share to the divergence, whatever its tokens are.
    """
    before = Window.partitionBy("feed", "token").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    seen = counts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    sizes = counts.groupBy(*FEED_WEEK).agg(F.sum("n").alias("n_tokens"))
    weeks = Window.partitionBy("feed").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    sizes = broadcast_if_small(sizes.withColumn("n_earlier", F.sum("n_tokens").over(weeks)))
    p, q = F.col("n") / F.col("n_tokens"), F.col("earlier") / F.col("n_earlier")
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    sums = seen.join(sizes, FEED_WEEK).groupBy(*FEED_WEEK, "n_tokens", "n_earlier").agg(
        F.sum(part(p, q) + part(q, p)).alias("both"), F.sum(q).alias("known")
    )
    divergence = (F.col("both") + 1 - F.col("known")) / 2
    distance = F.when(F.col("n_earlier").isNotNull(), F.sqrt(F.least(F.greatest(divergence, F.lit(0.0)), F.lit(1.0))))
    return sums.select(*FEED_WEEK, "n_tokens", distance.alias("distance"))


def _splits(counts: DataFrame) -> DataFrame:
    """(feed, week, told, is_peak): how well tokens tell whether they are from before ``week``, for
    each week with enough on both sides. At a peak they tell it better than for the weeks around.

    A token's part of the sum changes only after weeks that have it, so these changes are added up
    week by week and no token is listed for the other weeks.
    """
    token = Window.partitionBy("feed", "token")
    upto = F.sum("n").over(token.orderBy("week").rowsBetween(Window.unboundedPreceding, 0))
    moved = counts.withColumn("upto", upto).withColumn("all", F.sum("n").over(token))
    value = lambda b: _x_log_x(b) + _x_log_x(F.col("all") - b)
    change = value(F.col("upto")) - value(F.col("upto") - F.col("n"))
    weekly = moved.groupBy(*FEED_WEEK).agg(F.sum("n").alias("n"), F.sum(change).alias("change"))
    feed = Window.partitionBy("feed")
    earlier = feed.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    split = weekly.select(
        *FEED_WEEK,
        F.sum("n").over(earlier).alias("b"),
        F.sum("n").over(feed).alias("n"),
        F.sum("change").over(earlier).alias("change"),
        F.row_number().over(feed.orderBy("week")).alias("place"),
        F.count(F.lit(1)).over(feed).alias("weeks"),
    ).withColumn("a", F.col("n") - F.col("b"))
    enough = (F.col("place") > LEAST_WEEKS) & (F.col("weeks") - F.col("place") >= LEAST_WEEKS - 1)
    enough = enough & (F.col("a") >= LEAST_TOKENS) & (F.col("b") >= LEAST_TOKENS)
    # ``change`` has what a token's uses before and after the week add, less what they add as one.
    side = _x_log_x(F.col("n")) - _x_log_x(F.col("a")) - _x_log_x(F.col("b"))
    told = split.where("b > 0").select(*FEED_WEEK, ((F.col("change") + side) / side).alias("told"), enough.alias("_enough"))
    in_order = feed.orderBy("week")
    is_peak = F.col("told") > F.greatest(F.lag("told", 1, 0.0).over(in_order), F.lead("told", 1, 0.0).over(in_order))
    return told.withColumn("is_peak", is_peak).where("_enough").drop("_enough")


def vocabulary_drift(versions: DataFrame) -> DataFrame:
    """(feed, week, n_tokens, distance, changed) per feed and week, a Monday, with tokens.

    ``versions`` has doc_key, feed, sent_at and body. ``distance`` is NULL in a feed's first week. ``changed`` marks
    the first week of a lasting change: no earlier token is used from then on, or the measure has its highest peak there and stands out.
    """
    day = utc_day(F.col("sent_at"))
    docs = versions.select("feed", "doc_key", F.date_sub(day, F.weekday(day)).alias("week"), tokenize(F.col("body")).alias("tokens"))
    terms = docs.select("feed", "doc_key", "week", F.explode("tokens").alias("token"))
    terms = terms.groupBy("feed", "doc_key", "week", "token").agg(F.count(F.lit(1)).alias("n"))
    terms = terms.persist(StorageLevel.MEMORY_AND_DISK)
    counts = _weekly(terms)
    found = _distances(counts).persist(StorageLevel.MEMORY_AND_DISK)

    # The same documents, dealt out to the weeks at random by the weeks' shares of tokens.
    feed = Window.partitionBy("feed")
    share = F.sum("n_tokens").over(feed.orderBy("week")) / F.sum("n_tokens").over(feed)
    shares = found.select("feed", "week", share.alias("upto")).groupBy("feed").agg(F.array_sort(F.collect_list(F.struct("upto", "week"))).alias("weeks"))
    draw = hash_fraction(F.col("doc_key"))
    drawn = F.get(F.filter("weeks", lambda w: w["upto"] > F.col("draw")), 0)["week"]
    dealt = terms.withColumn("draw", draw).join(broadcast_if_small(shares), "feed").select("feed", drawn.alias("week"), "token", "n")
    chance = _splits(_weekly(dealt)).groupBy("feed").agg(F.max("told").alias("chance"))

    splits = _splits(counts).join(chance, "feed", "left")
    best = F.col("is_peak") & (F.row_number().over(feed.orderBy(F.desc("is_peak"), F.desc("told"), "week")) == 1)
    stands_out = F.coalesce(F.col("told") - F.col("chance") >= MARGIN, F.lit(False))
    changed = (F.col("told") > 1 - 1e-9) | (F.col("best") & stands_out)
    changes = splits.withColumn("best", best).where(changed).select(*FEED_WEEK, F.lit(True).alias("_changed"))
    return found.join(changes, FEED_WEEK, "left").select(*FEED_WEEK, "n_tokens", "distance", F.coalesce("_changed", F.lit(False)).alias("changed"))
