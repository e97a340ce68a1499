"""Plan what comes next: seats for the coming seminars, and the audience of the
next advertisements."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.columns import half_up_pct
from leadflow.plans import customers as C
from leadflow.plans import domain as D
from leadflow.plans import registrations as R
from leadflow.plans.features import encoder
from leadflow.plans.leads import seminar_day

#: Seminars from this day on are still to come.
UPCOMING_FROM = dt.date(D.SEASON, 6, 1)
#: An audience holds at least one in so many registrants.
AUDIENCE_PART = 20


# --- seats ------------------------------------------------------------------------

def with_chances(earlier: DataFrame, upcoming: DataFrame) -> DataFrame:
    """``upcoming`` registrants with ``chance``, their chance of attending as
    the ``earlier`` ones' attributes and attendance tell it. Without earlier
    registrants nothing is known, and it is one half."""
    known = earlier.withColumn("label", F.coalesce(R.attended(), F.lit(False)).cast("double"))
    if known.isEmpty():
        return upcoming.withColumn("chance", F.lit(0.5))
    model = Pipeline(stages=[*encoder(D.MODEL_FEATURES).getStages(), LogisticRegression(regParam=0.001, maxIter=100)]).fit(known)
    return model.transform(upcoming).withColumn("chance", vector_to_array("probability")[1])


def expected_attendance(registrants: DataFrame, start: dt.date = UPCOMING_FROM) -> DataFrame:
    """How many of the ``registrants`` of each seminar from ``start`` on will come."""
    dated = registrants.select("attended", *D.MODEL_FEATURES, seminar_day(F.col("session_date")).alias("seminar_day"))
    dated = dated.where(F.col("seminar_day").isNotNull()).checkpoint()
    scored = with_chances(dated.where(F.col("seminar_day") < start), dated.where(F.col("seminar_day") >= start))
    # Sums of decimals don't depend on the order of the rows.
    expected = F.sum(F.col("chance").cast("decimal(18,9)")).cast("double")
    return scored.groupBy("seminar_day", "city").agg(
        F.count(F.lit(1)).alias("n_registrants"), expected.alias("expected_attendees"), F.count_if(R.attended()).alias("n_attended")
    )


def attendance_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Registrants and expected attendees of every coming seminar."""
    return expected_attendance(R.clean_registrations(R.load(spark, base)))


# --- audiences --------------------------------------------------------------------

def choices(values: Column) -> Column:
    """Every choice of some, all or none of ``values``, in their order."""
    none = F.array(F.array().cast("array<string>"))
    return F.aggregate(values, none, lambda found, v: F.concat(found, F.transform(found, lambda some: F.array_append(some, v))))


def audiences(people: DataFrame, attributes: list[str]) -> DataFrame:
    """Groups of ``people`` with common values whose purchase rate is above that
    of everyone and of every wider group that leaves some of the values out.

    People are first counted by all their values, so the work that follows grows
    with the number of different people, not with their number. A choice of
    attributes has at most ``AUDIENCE_PART`` large groups, so few are compared.
    """
    value = lambda c: F.when(~F.col(c).isin("Unknown", "unknown"), F.concat(F.lit(f"{c}="), F.col(c)))
    kinds = people.groupBy(F.array_compact(F.array(*map(value, attributes))).alias("values")).agg(F.count(F.lit(1)).alias("n"), F.count_if("has_bought").alias("n_bought"))
    groups = kinds.select(F.explode(choices(F.col("values"))).alias("values"), "n", "n_bought").groupBy("values").agg(F.sum("n").alias("n"), F.sum("n_bought").alias("n_bought"))
    everyone = groups.where(F.size("values") == 0).select(F.col("n").alias("_n"), F.col("n_bought").alias("_bought"))
    large = groups.join(F.broadcast(everyone), F.col("n") * AUDIENCE_PART >= F.col("_n")).checkpoint()

    wider = large.select(F.col("values").alias("_values"), F.col("n").alias("_wide_n"), F.col("n_bought").alias("_wide_bought"))
    pairs = large.withColumn("_values", F.explode(choices(F.col("values")))).where(F.size("_values") < F.size("values")).join(wider, "_values")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    better = exact("n_bought") * exact("_wide_n") > exact("_wide_bought") * exact("n")
    best = pairs.groupBy("values", "n", "n_bought", "_n", "_bought").agg(F.bool_and(better).alias("_best")).where("_best")
    lift = (F.col("n_bought") / F.col("n")) / (F.col("_bought") / F.col("_n"))
    return best.select(F.array_join("values", " & ").alias("audience"), "n", "n_bought", half_up_pct("n_bought", "n").alias("bought_pct"), lift.alias("lift"))


def buyer_audiences(spark: SparkSession, base: str) -> DataFrame:
    """Combinations of registrants' attributes that go with more purchases."""
    gender = F.upper(F.substring("gender", 1, 1))
    technical = F.when(F.col("technical"), "yes").when(~F.col("technical"), "no")
    profiles = C.load_profiles(spark, base).select("phone", gender.alias("gender"), C.age_band_expr(F.col("age")).alias("age_band"), technical.alias("technical"))
    people = C.registrant_customers(spark, base).join(profiles, "phone", "left").withColumn("has_bought", F.col("bought") == D.BOUGHT)
    return audiences(people, ["variation", "salary_band", "channel", "city", "gender", "age_band", "technical"])
