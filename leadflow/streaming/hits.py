"""Streaming page-hit jobs: exactly-once de-duplication, daily product-page
reach and browsing sessions.

No event is dropped for being late, in whatever order files arrive. Each
micro-batch is merged into keyed tables in ``foreachBatch``: its rows land in
partitions named by batch id (rewritten whole on a rerun, so a replayed batch
changes nothing), and only the arrival days, days or sessions that it touched
are compared or recomputed.

Each job keeps its tables and its progress below ``root``. Started again with
the same ``root`` it goes on where it stopped; without one it begins anew.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions.columns import epoch_day, half_up_pct
from leadflow.operators import hits as H
from leadflow.plans.web import SESSION_GAP_SECONDS, is_product
from leadflow.session import fresh_dir
from leadflow.sources.landing import HitMerger, overwrite_partitions, read_landed
from leadflow.sources.schemas import PAGE_HITS

#: Files in a micro-batch.
FILES_PER_BATCH = 1000

REACH = "n_visitors long, n_product_visitors long, reach_pct double, day date"
SESSION_VERSIONS = "user_id long, session_start timestamp, session_end timestamp, n_hits long, n_product_hits long, day date, batch_id long"
LONGEST = "seconds long, batch_id long"
LATENESS = "days_late int, n_hits long, batch_id long"


def hit_stream(spark: SparkSession, base: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The page-hit files of ``base`` as a stream, in file order."""
    return (
        spark.readStream.schema(PAGE_HITS)
        .option("basePath", base)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{base.rstrip('/')}/page_hits.parquet*")
    )


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def streaming_hit_dedup(spark: SparkSession, base: str, root: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    """Every event once. A redelivery is an identical copy, so only events
    that arrived on the same day are compared."""
    root = root or fresh_dir(spark, "stream/hit_dedup")
    sink = HitMerger(spark, f"{root}/table")
    _run(hit_stream(spark, base, files).writeStream.foreachBatch(sink.merge), f"{root}/_checkpoint")
    return sink.table()


class DailyReach:
    """Daily reach kept current from micro-batches of hits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.visits = f"{root}/visits"
        self.reach = f"{root}/reach"

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        visits = (
            batch.where(F.col("user_id").isNotNull())
            .groupBy(epoch_day(F.col("ts")).alias("day"), "user_id")
            .agg(F.max((F.col("page_type") == "product").cast("int")).alias("p"))
        )
        visits = visits.fillna(0, subset=["p"]).withColumn("batch_id", F.lit(batch_id))
        days = [r.day for r in visits.select("day").distinct().collect()]
        if not days:
            return
        overwrite_partitions(visits, self.visits, "day", "batch_id")
        stored = self.spark.read.parquet(self.visits).where(F.col("day").isin(days))
        reach = (
            stored.groupBy("day", "user_id")
            .agg(F.max("p").alias("p"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_visitors"), F.sum("p").cast("long").alias("n_product_visitors"))
        )
        overwrite_partitions(reach.withColumn("reach_pct", half_up_pct("n_product_visitors", "n_visitors")), self.reach, "day")

    def table(self) -> DataFrame:
        return read_landed(self.spark, self.reach, REACH).select("day", "n_visitors", "n_product_visitors", "reach_pct")


def streaming_daily_reach(spark: SparkSession, base: str, root: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    root = root or fresh_dir(spark, "stream/daily_reach")
    sink = DailyReach(spark, root)
    _run(hit_stream(spark, base, files).writeStream.foreachBatch(sink.merge), f"{root}/_checkpoint")
    return sink.table()


class SessionTable:
    """Browsing sessions kept current from micro-batches of hits.

    New hits make sessions of their own, which are joined with the stored ones
    within one gap. Only sessions that change are written, as a newer version
    below the batch that changed them; a session that went into another one gets
    a last version without hits. So a batch reads the sessions of its visitors
    around its days and writes nothing about anyone else.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.hits = HitMerger(spark, f"{root}/hits", columns=("event_id", "user_id", "ts", "page_type"))
        self.sessions = f"{root}/sessions"
        self.longest = f"{root}/longest"

    def _versions(self) -> DataFrame:
        return read_landed(self.spark, self.sessions, SESSION_VERSIONS)

    def _current(self, versions: DataFrame) -> DataFrame:
        latest = versions.groupBy("user_id", "session_start").agg(F.max_by(F.struct("session_end", "n_hits", "n_product_hits"), "batch_id").alias("s"))
        return latest.select("user_id", "session_start", "s.*").where("n_hits > 0")

    def _around(self, new: DataFrame, batch_id: int) -> DataFrame:
        """The stored sessions that ``new`` ones may join: those of the same
        visitors that start at most the longest session and a gap earlier."""
        longest = read_landed(self.spark, self.longest, LONGEST).where(F.col("batch_id") < batch_id).agg(F.max("seconds")).first()[0] or 0
        back = 1 + int(longest + SESSION_GAP_SECONDS) // 86_400
        days = new.select(F.explode(F.sequence(F.date_sub(epoch_day("session_start"), back), F.date_add(epoch_day("session_end"), 1))).alias("day"))
        near = F.col("day").isin([r.day for r in days.distinct().collect()]) & (F.col("batch_id") < batch_id)
        return self._current(self._versions().where(near).join(new.select("user_id").distinct(), "user_id", "left_semi"))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.hits.merge(batch, batch_id)
        hits = self.hits.new_in(batch_id).where(F.col("user_id").isNotNull())
        new = H.sessions(H.with_neighbours(hits, SESSION_GAP_SECONDS), is_product()).drop("duration_seconds", "_duration_us", "_product_us")
        # Looked at for its days, for its visitors and as it is, so it is kept while the batch runs.
        new.persist(StorageLevel.DISK_ONLY)
        try:
            parts = new.withColumn("is_new", F.lit(True)).unionByName(self._around(new, batch_id).withColumn("is_new", F.lit(False)))
            changed = H.joined_sessions(parts, SESSION_GAP_SECONDS).withColumns({"day": epoch_day("session_start"), "batch_id": F.lit(batch_id)})
            overwrite_partitions(changed, self.sessions, "day", "batch_id")
        finally:
            new.unpersist()
        seconds = F.unix_timestamp("session_end") - F.unix_timestamp("session_start") + 1
        longest = self._versions().where(F.col("batch_id") == batch_id).agg(F.max(seconds).alias("seconds")).withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(longest, self.longest, "batch_id")

    def table(self) -> DataFrame:
        seconds = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(float(H.MICROS))
        return self._current(self._versions()).withColumn("duration_seconds", seconds)


def streaming_browse_sessions(spark: SparkSession, base: str, root: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    root = root or fresh_dir(spark, "stream/browse_sessions")
    sink = SessionTable(spark, root)
    _run(hit_stream(spark, base, files).writeStream.foreachBatch(sink.merge), f"{root}/_checkpoint")
    return sink.table()


class Lateness:
    """How many days after their own day hits arrive, counted batch by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.hits = HitMerger(spark, f"{root}/hits")
        self.counts = f"{root}/counts"

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.hits.merge(batch, batch_id)
        days = F.greatest(F.date_diff(epoch_day("received_at"), epoch_day("ts")), F.lit(0))
        new = self.hits.new_in(batch_id).where(F.col("user_id").isNotNull())
        counts = new.groupBy(days.alias("days_late")).agg(F.count(F.lit(1)).alias("n_hits"))
        overwrite_partitions(counts.withColumn("batch_id", F.lit(batch_id)), self.counts, "batch_id")

    def table(self) -> DataFrame:
        """Hits by days late, and how many come later still: what a day's reach
        lacks if it is final that many days after its first report."""
        counts = read_landed(self.spark, self.counts, LATENESS).groupBy("days_late").agg(F.sum("n_hits").alias("n_hits"))
        # One row for each number of days, so a single task can order them.
        later = Window.orderBy(F.desc("days_late")).rowsBetween(Window.unboundedPreceding, -1)
        missing = counts.withColumn("n_missing", F.coalesce(F.sum("n_hits").over(later), F.lit(0)))
        return missing.withColumn("missing_pct", half_up_pct("n_missing", F.sum("n_hits").over(Window.partitionBy())))


def hit_stream_lateness(spark: SparkSession, base: str, root: str | None = None, files: int = FILES_PER_BATCH) -> DataFrame:
    root = root or fresh_dir(spark, "stream/lateness")
    sink = Lateness(spark, root)
    _run(hit_stream(spark, base, files).writeStream.foreachBatch(sink.merge), f"{root}/_checkpoint")
    return sink.table()
