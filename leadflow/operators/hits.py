"""Page-hit analytics: de-duplication, next-hit durations and sessions.

A visitor can produce a large share of all hits (a staff account, a bot), so
no step sorts one visitor's whole history in one task. Hits are bucketed by
(visitor, ts // gap). The hit before or after any hit, when it lies within
one gap, is in the same or a neighbouring bucket, so a window inside each
bucket plus a per-bucket summary (first and last hit, last session start)
gives exact neighbours and session starts. The summary has at most one row
per visitor per gap-long interval, whatever the number of hits, so the
cross-bucket step that orders one visitor's buckets stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.columns import epoch_day

MICROS = 1_000_000


def dedup_events(hits: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per event id; redeliveries are identical rows, so any copy will do.

    Planned as a hash aggregate with a map-side partial step.
    """
    return hits.dropDuplicates([key])


def identified(hits: DataFrame, user: str = "user_id") -> DataFrame:
    return dedup_events(hits).where(F.col(user).isNotNull())


def with_neighbours(
    hits: DataFrame,
    gap_seconds: int = 1800,
    user: str = "user_id",
    ts: str = "ts",
    tie: str = "event_id",
    raw: DataFrame | None = None,
) -> DataFrame:
    """Add, per hit, the micros of the visitor's previous and next hit when
    that hit lies within one gap (``_prev_us`` / ``_next_us``, else null),
    the hit's own micros ``_us`` and its session start ``_start_us``.

    Hits of a visitor, ordered by (ts, tie), share a session while each gap to
    the previous hit is at most ``gap_seconds``.

    A bucket is one gap wide, so no session starts inside one after its first
    hit. All that other buckets need to know is a bucket's first and last time.
    Redeliveries can't change these, so they are taken from ``raw``, the hits
    before de-duplication, if given, and hits are de-duplicated once.
    """
    gap_us = gap_seconds * MICROS

    def bucketed(df: DataFrame) -> DataFrame:
        us = df.withColumn("_us", F.unix_micros(F.col(ts).cast("timestamp")))
        return us.withColumn("_b", F.floor(F.col("_us") / F.lit(gap_us)).cast("long"))

    w = Window.partitionBy(user, "_b").orderBy("_us", tie)
    h = bucketed(hits).withColumns({"_lag": F.lag("_us").over(w), "_lead": F.lead("_us").over(w)})
    every = bucketed(hits if raw is None else raw.where(F.col(user).isNotNull()))
    buckets = every.groupBy(user, "_b").agg(F.min("_us").alias("_first_us"), F.max("_us").alias("_last_us"))
    by_user = Window.partitionBy(user).orderBy("_b")
    prev_b = F.lag("_b").over(by_user)
    buckets = buckets.withColumns(
        {
            "_prev_last": F.when(prev_b == F.col("_b") - 1, F.lag("_last_us").over(by_user)),
            "_next_first": F.when(F.lead("_b").over(by_user) == F.col("_b") + 1, F.lead("_first_us").over(by_user)),
        }
    )
    opens = F.col("_prev_last").isNull() | (F.col("_first_us") - F.col("_prev_last") > gap_us)
    buckets = buckets.withColumn("_first_start", F.when(opens, F.col("_first_us")))
    carried = F.last("_first_start", ignorenulls=True).over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.select(
        F.col(user).alias("_u"),
        F.col("_b").alias("_bb"),
        "_prev_last",
        "_next_first",
        F.coalesce(F.col("_first_start"), carried).alias("_entry_start"),
    )

    h = h.join(buckets, (F.col(user) == F.col("_u")) & (F.col("_b") == F.col("_bb")), "left")
    prev_us = F.coalesce(F.col("_lag"), F.col("_prev_last"))
    next_us = F.coalesce(F.col("_lead"), F.col("_next_first"))
    h = h.withColumns(
        {
            "_prev_us": F.when(F.col("_us") - prev_us <= gap_us, prev_us),
            "_next_us": F.when(next_us - F.col("_us") <= gap_us, next_us),
            "_start_us": F.col("_entry_start"),
        }
    )
    return h.select(*hits.columns, "_us", "_prev_us", "_next_us", "_start_us")


def next_hit_durations(enriched: DataFrame) -> F.Column:
    """Seconds from a hit to the visitor's next hit within one gap, else null."""
    return ((F.col("_next_us") - F.col("_us")) / F.lit(float(MICROS))).cast("double")


def sessions(enriched: DataFrame, is_product: F.Column, user: str = "user_id") -> DataFrame:
    """One row per (visitor, session) from ``with_neighbours`` output.

    Also carries the duration and the summed product-page dwell time in
    integer microseconds (``_duration_us``, ``_product_us``), so sums over
    sessions are exact and do not depend on summation order.
    """
    dur_us = F.col("_next_us") - F.col("_us")
    return (
        enriched.groupBy(user, "_start_us")
        .agg(
            F.max("_us").alias("_end_us"),
            F.count(F.lit(1)).alias("n_hits"),
            F.count_if(is_product).alias("n_product_hits"),
            F.sum(F.when(is_product, dur_us)).alias("_product_us"),
        )
        .select(
            user,
            F.timestamp_micros("_start_us").alias("session_start"),
            F.timestamp_micros("_end_us").alias("session_end"),
            "n_hits",
            "n_product_hits",
            ((F.col("_end_us") - F.col("_start_us")) / F.lit(float(MICROS))).alias("duration_seconds"),
            (F.col("_end_us") - F.col("_start_us")).alias("_duration_us"),
            "_product_us",
        )
    )


def joined_sessions(parts: DataFrame, gap_seconds: int = 1800, user: str = "user_id") -> DataFrame:
    """Join pieces of sessions that lie within one gap of each other.

    ``parts`` has sessions and ``is_new``. Returned are the sessions that hold a
    new piece, and with ``n_hits`` 0 the old ones that went into a session with
    an earlier start. Sessions are chains of hits, so their first and last time
    tell all about what they join with.
    """
    us = parts.withColumns({"_from": F.unix_micros("session_start"), "_to": F.unix_micros("session_end")})
    in_turn = Window.partitionBy(user).orderBy("_from")
    reached = F.max("_to").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (F.col("_from") - reached > gap_seconds * MICROS)
    chained = us.withColumn("_opens", F.when(opens, F.col("session_start")))
    chained = chained.withColumn("_first", F.last("_opens", ignorenulls=True).over(in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    touched = chained.withColumn("_touched", F.bool_or("is_new").over(Window.partitionBy(user, "_first"))).where("_touched")
    whole = touched.groupBy(user, F.col("_first").alias("session_start")).agg(
        F.max("session_end").alias("session_end"), F.sum("n_hits").alias("n_hits"), F.sum("n_product_hits").alias("n_product_hits")
    )
    moved = touched.where(~F.col("is_new") & (F.col("session_start") != F.col("_first")))
    return whole.unionByName(moved.select(user, "session_start", "session_end", F.lit(0).alias("n_hits"), F.lit(0).alias("n_product_hits")))


def daily_reach(hits: DataFrame, is_product: F.Column, user: str = "user_id", ts: str = "ts") -> DataFrame:
    """Per UTC day: distinct visitors and distinct visitors with a product hit.

    Two aggregation steps instead of two distinct counts: first one row per
    (day, visitor), map-side combined, then a count per day.
    """
    per_visitor = (
        hits.where(F.col(user).isNotNull())
        .groupBy(epoch_day(F.col(ts)).alias("day"), F.col(user))
        .agg(F.max(is_product.cast("int")).alias("_p"))
    )
    return per_visitor.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_visitors"),
        F.sum("_p").cast("long").alias("n_product_visitors"),
    )
