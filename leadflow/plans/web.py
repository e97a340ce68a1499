"""Website analytics on page hits: product-page reach and dwell time,
browsing sessions, per-visitor browsing features and approximate counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions.columns import epoch_day, half_up_pct, phone_from_user_id
from leadflow.operators import hits as H
from leadflow.sources.tables import read_table

PRODUCT = "product"
CHECKOUT = "checkout"
SESSION_GAP_SECONDS = 30 * 60


def load_hits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "page_hits")


def is_product() -> F.Column:
    return F.coalesce(F.col("page_type") == PRODUCT, F.lit(False))


def enriched_hits(hits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    return H.with_neighbours(H.identified(hits), gap_seconds, raw=hits)


def product_page_reach(spark: SparkSession, base: str) -> DataFrame:
    reach = H.daily_reach(load_hits(spark, base), is_product())
    return reach.withColumn("reach_pct", half_up_pct("n_product_visitors", "n_visitors"))


def product_durations(hits: DataFrame) -> DataFrame:
    e = enriched_hits(hits)
    return e.where(is_product()).select("event_id", "user_id", "ts", H.next_hit_durations(e).alias("duration_seconds"))


def product_page_duration(spark: SparkSession, base: str) -> DataFrame:
    return product_durations(load_hits(spark, base))


def browse_session_table(hits: DataFrame) -> DataFrame:
    return H.sessions(enriched_hits(hits), is_product())


def browse_sessions(spark: SparkSession, base: str) -> DataFrame:
    return browse_session_table(load_hits(spark, base)).drop("_duration_us", "_product_us")


def browse_features(hits: DataFrame) -> DataFrame:
    """Per visitor: sessions, hits, session time and product-page dwell time."""
    s = browse_session_table(hits)
    us = F.lit(float(H.MICROS))
    per_user = s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("n_hits").cast("long").alias("n_hits"),
        F.sum("_duration_us").alias("_total_us"),
        F.sum("n_product_hits").cast("long").alias("n_product_hits"),
        F.sum("_product_us").alias("_product_us"),
    )
    return per_user.select(
        "user_id",
        phone_from_user_id(F.col("user_id")).alias("phone"),
        "n_sessions",
        "n_hits",
        (F.col("_total_us") / us).alias("total_session_seconds"),
        (F.col("_total_us") / F.col("n_sessions") / us).alias("mean_session_seconds"),
        "n_product_hits",
        (F.coalesce(F.col("_product_us"), F.lit(0)) / us).alias("product_seconds"),
    )


def lead_browse_features(spark: SparkSession, base: str) -> DataFrame:
    return browse_features(load_hits(spark, base))


def course_page() -> F.Column:
    """The page without query string, case and trailing slash."""
    return F.rtrim(F.lower(F.substring_index("page_path", "?", 1)), F.lit("/"))


def page_visits(hits: DataFrame) -> DataFrame:
    """One row per course page and session that viewed it: the number of views,
    their known durations, and whether a checkout followed the first view.

    One aggregation has a row for every page of a session and one for all its
    other hits, which knows the last checkout. The window that spreads it over
    the session therefore orders pages, not hits.
    """
    e = enriched_hits(hits)
    at, dwell = F.struct("_us", "event_id"), F.col("_next_us") - F.col("_us")
    pages = e.groupBy("user_id", "_start_us", F.when(is_product(), course_page()).alias("page")).agg(
        F.min(at).alias("_first"), F.max(F.when(F.col("page_type") == CHECKOUT, at)).alias("_checkout"),
        F.count(F.lit(1)).alias("n_views"), F.count(dwell).alias("_timed"), F.sum(dwell).alias("_dwell_us"),
    )
    last_checkout = F.max("_checkout").over(Window.partitionBy("user_id", "_start_us"))
    followed = F.coalesce(last_checkout > F.col("_first"), F.lit(False))
    return pages.withColumn("to_checkout", followed).where(F.col("page").isNotNull())


def product_page_report(spark: SparkSession, base: str) -> DataFrame:
    """Course pages by views, visitors, time spent and how often a visit goes
    on to checkout."""
    per_visitor = page_visits(load_hits(spark, base)).groupBy("page", "user_id").agg(
        F.sum("n_views").alias("n_views"), F.count(F.lit(1)).alias("n_visits"), F.count_if("to_checkout").alias("n_checkout_visits"),
        F.sum("_timed").alias("_timed"), F.sum("_dwell_us").alias("_dwell_us"),
    )
    pages = per_visitor.groupBy("page").agg(
        F.sum("n_views").alias("n_views"), F.count(F.lit(1)).alias("n_visitors"), F.sum("n_visits").alias("n_visits"),
        F.sum("n_checkout_visits").alias("n_checkout_visits"), F.sum("_timed").alias("_timed"), F.sum("_dwell_us").alias("_dwell_us"),
    )
    mean = F.when(F.col("_timed") > 0, F.col("_dwell_us") / F.col("_timed") / F.lit(float(H.MICROS)))
    return pages.select(
        "page", "n_views", "n_visitors", "n_visits", "n_checkout_visits", half_up_pct("n_checkout_visits", "n_visits").alias("checkout_pct"),
        mean.alias("mean_seconds"),
    )


def visit_steps(hits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """(user_id, from_page, to_page) of every step within a visit, with steps
    from ``(start)`` and to ``(end)``.

    Hits are put in order within stretches of one gap, so a busy visitor is
    spread over many tasks. Only the first and last hit of each stretch meet
    those of the visitor's other stretches.
    """
    gap_us, us = gap_seconds * H.MICROS, F.unix_micros(F.col("ts").cast("timestamp"))
    page = F.when(course_page() == "", "/").otherwise(course_page())
    placed = H.identified(hits).select("user_id", "event_id", us.alias("_us"), F.floor(us / F.lit(gap_us)).alias("_stretch"), page.alias("page"))
    inside, across = (Window.partitionBy(*keys).orderBy("_us", "event_id") for keys in (["user_id", "_stretch"], ["user_id"]))
    placed = placed.withColumns({"_next": F.lead("page").over(inside), "_first": F.row_number().over(inside) == 1})
    within = placed.where(F.col("_next").isNotNull()).select("user_id", F.col("page").alias("from_page"), F.col("_next").alias("to_page"))

    near = lambda us: F.coalesce(F.abs(us - F.col("_us")) <= gap_us, F.lit(False))
    edges = placed.where(F.col("_first") | F.col("_next").isNull()).withColumns({
        "_begins": F.col("_first") & ~near(F.lag("_us").over(across)),
        "_after": F.when(near(F.lead("_us").over(across)), F.lead("page").over(across)).otherwise("(end)"),
    })
    step = lambda start, end: F.struct(start.alias("from_page"), end.alias("to_page"))
    steps = F.array_compact(F.array(
        F.when(F.col("_begins"), step(F.lit("(start)"), F.col("page"))), F.when(F.col("_next").isNull(), step(F.col("page"), F.col("_after")))
    ))
    return within.unionByName(edges.select("user_id", F.inline(steps)))


def page_flow(spark: SparkSession, base: str) -> DataFrame:
    """How often visitors go from one page to another, and where visits begin and end."""
    per_visitor = visit_steps(load_hits(spark, base)).groupBy("from_page", "to_page", "user_id").agg(F.count(F.lit(1)).alias("n"))
    flow = per_visitor.groupBy("from_page", "to_page").agg(F.sum("n").alias("n_steps"), F.count(F.lit(1)).alias("n_visitors"))
    leaving = F.sum("n_steps").over(Window.partitionBy("from_page"))
    return flow.withColumn("share_pct", half_up_pct("n_steps", leaving))


def approx_daily_visitors(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct visitors per UTC day (redeliveries cannot change it)."""
    h = load_hits(spark, base).where(F.col("user_id").isNotNull())
    return h.groupBy(epoch_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("n_visitors_est")
    )


def approx_duration_quantiles(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Per-day median and 90th percentile of product-page dwell time, from
    mergeable quantile sketches (rank error at most n / accuracy)."""
    d = product_durations(load_hits(spark, base)).where(F.col("duration_seconds").isNotNull())
    q = F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy)
    return (
        d.groupBy(epoch_day(F.col("ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("day", "n", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds"))
    )


def top_visitors(hits: DataFrame, share: float = 0.01) -> DataFrame:
    """Visitors with at least ``share`` of all identified, de-duplicated hits.

    Counts are exact per visitor (a map-side combined aggregate); the total is
    one row, joined to them.
    """
    h = H.identified(hits)
    counts = h.groupBy("user_id").agg(F.count(F.lit(1)).alias("hits_est"))
    total = counts.agg(F.sum("hits_est").alias("_total"))
    return counts.join(F.broadcast(total), F.col("hits_est") >= F.lit(share) * F.col("_total")).drop("_total")


def approx_top_visitors(spark: SparkSession, base: str) -> DataFrame:
    return top_visitors(load_hits(spark, base))
