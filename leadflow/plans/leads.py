"""Questions about single leads: who they are, what they did before their
seminar, how long they take to enroll and whom to call next."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.columns import epoch_day, half_up_pct, normalized_email, normalized_phone
from leadflow.operators import clean
from leadflow.operators.identity import lead_identity_clusters
from leadflow.operators.ranking import ranked
from leadflow.plans import customers as C
from leadflow.plans import domain as D
from leadflow.plans import registrations as R
from leadflow.plans.models import SEED, prepared
from leadflow.plans.web import load_hits
from leadflow.session import fresh_dir


def seminar_day(session_date: Column) -> Column:
    """The day of a seminar from its ``month/day`` label, null if there is no such day."""
    return F.try_to_timestamp(F.concat(F.lit(f"{D.SEASON}/"), F.trim(session_date)), F.lit("yyyy/M/d")).cast("date")


# --- one record per person ---------------------------------------------------------

def merged_leads(records: DataFrame) -> DataFrame:
    """One row for each cluster of ``records``. Of every field the first value
    that is there counts, in the order of source and row.

    All columns are aggregates that combine before the shuffle, so a cluster may
    hold any share of the records.
    """
    place = F.struct("source", "row_id")
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), place)).alias(c)
    return records.groupBy("cluster_source", "cluster_row_id").agg(
        F.count_if(F.col("source") == "registrations").alias("n_registrations"),
        F.count_if(F.col("source") == "enrollments").alias("n_enrollments"),
        first("name"), first("email"), first("phone"), F.bool_or("attended").alias("attended"), F.bool_or("bought").alias("bought"),
    )


def contact_records(registrations: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Rows of both tables with normalized contacts, and whether the person
    attended a seminar that took place or bought the course."""
    held = ~F.coalesce(F.col("session_raw").contains(D.CANCELLED_SESSION), F.lit(False))
    came, bought = held & F.col("attended").eqNullSafe(D.YES), F.col("refunded").eqNullSafe(D.NO)
    contact = lambda phone: (normalized_email("email").alias("email"), normalized_phone(phone).alias("phone"))
    regs = registrations.select(F.lit("registrations").alias("source"), "row_id", "name", *contact("phone"), came.alias("attended"), F.lit(False).alias("bought"))
    enrs = enrollments.select(F.lit("enrollments").alias("source"), "row_id", "name", *contact("contact_phone"), F.lit(False).alias("attended"), bought.alias("bought"))
    return regs.unionByName(enrs)


def unified_leads(spark: SparkSession, base: str) -> DataFrame:
    """Each person's registrations and enrollments merged into one record."""
    records = contact_records(R.load(spark, base), C.load_enrollments(spark, base))
    return merged_leads(records.join(lead_identity_clusters(spark, base), ["source", "row_id"]))


# --- browsing before the seminar ----------------------------------------------------

def first_days(hits: DataFrame) -> DataFrame:
    """Per visitor the first day on which any page, a course page and the
    checkout were seen. Redeliveries can't change these."""
    seen = lambda page: F.min(F.when(F.col("page_type") == page, F.col("day")))
    days = hits.where(F.col("user_id").isNotNull()).select("user_id", "page_type", epoch_day("ts").alias("day"))
    return days.groupBy("user_id").agg(F.min("day").alias("_other"), seen("product").alias("_product"), seen("checkout").alias("_checkout"))


def footprints(registrants: DataFrame, enrollments: DataFrame, hits: DataFrame) -> DataFrame:
    """Registrants with ``footprint``, the furthest page they had seen before
    the seminar day, and ``refunded`` of their enrollment.

    What a visitor saw before any given day follows from the first day for each
    kind of page. So every visitor is one row in the join, however many hits.
    """
    number = F.regexp_extract(normalized_phone("phone"), r"^09(\d{8})$", 1)
    leads = registrants.select("phone", "attended", seminar_day(F.col("session_date")).alias("day"), number.alias("number"))
    leads = leads.where((F.col("number") != "") & F.col("day").isNotNull()).withColumn("user_id", F.col("number").cast("long"))
    before = [(F.col(f"_{kind}") < F.col("day"), kind) for kind in ("checkout", "product", "other")]
    seen = leads.join(first_days(hits), "user_id", "left").withColumn("footprint", clean.first_match(before, F.lit("none")))
    return seen.join(enrollments.select("phone", "refunded"), "phone", "left")


def footprint_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Attendance and purchase by how far registrants had browsed before."""
    enrollments = C.clean_enrollments(C.load_enrollments(spark, base))
    leads = footprints(R.clean_registrations(R.load(spark, base)), enrollments, load_hits(spark, base))
    counts = leads.groupBy("footprint").agg(
        F.count(F.lit(1)).alias("n_registrants"), F.count_if(R.attended()).alias("n_attended"), F.count_if(F.col("refunded") == D.NO).alias("n_bought")
    )
    return counts.withColumns({"attended_pct": half_up_pct("n_attended", "n_registrants"), "bought_pct": half_up_pct("n_bought", "n_registrants")})


# --- from the first seminar to the enrollment ---------------------------------------

def first_sessions(registrations: DataFrame) -> DataFrame:
    """(phone, channel, day): a lead's earliest seminar and how they heard of it."""
    rows = clean.sentinel_to_null(R.assign_channel(R.exclude_cancelled(registrations)).select("row_id", "phone", F.col("channel").alias("_channel"), "session_raw"), "session_raw", D.SENTINEL_SESSIONS, ["session_raw"])
    filled = clean.split_session(clean.forward_fill(rows, ["session_raw"], "row_id"), "session_raw")
    dated = filled.withColumn("day", seminar_day(F.col("session_date"))).where(F.col("day").isNotNull() & F.col("phone").isNotNull())
    return dated.groupBy("phone").agg(F.min(F.struct("day", "row_id", "_channel")).alias("first")).select("phone", F.col("first._channel").alias("channel"), "first.day")


def session_to_purchase_lag(spark: SparkSession, base: str) -> DataFrame:
    """Days from a lead's first seminar to the enrollment, by the channel of
    that seminar. People who enrolled before it are counted apart."""
    enrollments = C.clean_enrollments(C.load_enrollments(spark, base)).select("phone", "enrolled_on")
    lags = first_sessions(R.load(spark, base)).join(enrollments, "phone").withColumn("days", F.date_diff("enrolled_on", "day"))
    later = F.when(F.col("days") >= 0, F.col("days"))
    return lags.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_leads"), F.count_if(F.col("days") < 0).alias("n_before"), F.avg(later).alias("mean_days"), F.median(later).alias("median_days")
    )


# --- whom to call next ----------------------------------------------------------------

def fit_purchase_model(registrants: DataFrame, path: str) -> str:
    """Fit the forest that tells buyers from other registrants; store it at ``path``."""
    forest = RandomForestClassifier(numTrees=100, maxDepth=5, impurity="gini", featureSubsetStrategy="sqrt", seed=SEED)
    forest.fit(registrants).write().save(path)
    return path


def score_leads(leads: DataFrame, path: str) -> DataFrame:
    """(phone, probability, rank) of ``leads`` by the model stored at ``path``,
    the likeliest buyer first."""
    scored = RandomForestClassificationModel.load(path).transform(leads)
    chances = scored.select("phone", vector_to_array("probability")[1].alias("probability"))
    return ranked(chances, [F.col("probability").desc(), F.col("phone").asc()])


def score_open_leads(spark: SparkSession, base: str) -> DataFrame:
    """Registrants who have not enrolled, ranked by their likelihood to buy."""
    registrants = prepared(spark, base, C.registrant_customers).data
    model = fit_purchase_model(registrants, fresh_dir(spark, "purchase_model"))
    enrolled = C.clean_enrollments(C.load_enrollments(spark, base)).select("phone")
    return score_leads(registrants.where(F.col("phone") != D.MISSING_PHONE).join(enrolled, "phone", "left_anti"), model)
