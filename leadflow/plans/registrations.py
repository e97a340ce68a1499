"""Registration cleaning and the attendance metrics that read its stages.

Stage order matters and is kept: exclusion of the cancelled seminar, exact
then email then phone de-duplication, channel assignment, sentinel nulling,
forward fill, session split and spelling aliases. Metrics read the stage
they are defined on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.columns import half_up_pct
from leadflow.operators import clean, dedup, profile, rates
from leadflow.operators.crosstab import crosstab_margins
from leadflow.plans import domain as D
from leadflow.session import ensure_checkpoint_dir
from leadflow.sources.tables import read_table

CLEAN_COLUMNS = (
    "row_id", "variation", "name", "phone", "email", "salary_band", "channel",
    "attended", "city", "session_date", "weekday", "venue",
)

#: What the cleaned columns and the reports are made of.
FILLED_COLUMNS = ("row_id", "registered_on", "variation", "name", "phone", "email", "session_raw", "salary_band", "occupation", "channel", "attended")


def load(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "registrations")


# --- single steps -----------------------------------------------------------

def exclude_cancelled(raw: DataFrame) -> DataFrame:
    return clean.filter_exclude_containing(raw, "session_raw", D.CANCELLED_SESSION)


def channel_expr() -> F.Column:
    s, ch = F.col("session_raw"), F.col("channel")
    return clean.first_match(
        [
            (s == D.LEAD_LIST, D.CHANNEL_LEAD_LIST),
            ((s == D.TICKETING) | ch.isNull(), D.CHANNEL_TICKETING),
            *[(ch == old, new) for old, new in D.CHANNEL_ALIASES.items()],
        ],
        ch,
    )


def assign_channel(df: DataFrame) -> DataFrame:
    return df.withColumn("channel", channel_expr())


def dedup_registrants(df: DataFrame) -> DataFrame:
    """Exact repeats, then first per email, then first per phone."""
    exact = dedup.dedup_exact(df, "row_id", D.SHEET_COLUMNS)
    return dedup.dedup_cascade(exact, [["email"], ["phone"]], "row_id")


def registrants(raw: DataFrame) -> DataFrame:
    """Steps 1-4: the stage the channel, LINE-id and z-test metrics read."""
    return assign_channel(dedup_registrants(exclude_cancelled(raw)))


def finish(stage4: DataFrame) -> DataFrame:
    """Steps 5-8 on the channel-assigned registrants, all columns kept."""
    nulled = clean.sentinel_to_null(stage4, "session_raw", D.SENTINEL_SESSIONS)
    filled = clean.forward_fill(nulled, ["registered_on", "session_raw"], "row_id")
    split = clean.split_session(filled, "session_raw")
    return clean.canonicalize(split, {"venue": D.VENUE_ALIASES, "salary_band": D.SALARY_ALIASES})


def clean_full(raw: DataFrame) -> DataFrame:
    """Cleaned registrants with all columns that reports read.

    Blank sessions are filled in two passes over the registrants. These are
    written once before, so that de-duplication doesn't run twice.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    return finish(registrants(raw).select(*FILLED_COLUMNS).checkpoint())


def clean_registrations(raw: DataFrame) -> DataFrame:
    return clean_full(raw).select(*CLEAN_COLUMNS)


# --- registered queries -----------------------------------------------------

def filter_excluded_sessions(spark: SparkSession, base: str) -> DataFrame:
    return exclude_cancelled(load(spark, base)).select("row_id", "session_raw")


def missing_phone_rows(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base).where(F.col("phone").isNull()).select("row_id", "name", "email", "session_raw")


def assign_channel_query(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base).select("row_id", channel_expr().alias("channel_clean"))


def sentinel_to_null_query(spark: SparkSession, base: str) -> DataFrame:
    df = assign_channel(load(spark, base))
    return clean.sentinel_to_null(df, "session_raw", D.SENTINEL_SESSIONS).select("row_id", "session_raw", "channel")


def forward_fill_sessions(spark: SparkSession, base: str) -> DataFrame:
    df = clean.sentinel_to_null(assign_channel(load(spark, base)), "session_raw", D.SENTINEL_SESSIONS)
    return clean.forward_fill(df, ["registered_on", "session_raw"], "row_id").select("row_id", "registered_on", "session_raw")


def split_sessions(spark: SparkSession, base: str) -> DataFrame:
    return clean.split_session(load(spark, base), "session_raw").select("row_id", "city", "session_date", "weekday", "venue")


def dedup_exact_registrations(spark: SparkSession, base: str) -> DataFrame:
    return dedup.dedup_exact(load(spark, base), "row_id", D.SHEET_COLUMNS).select("row_id")


def dedup_first_per_email(spark: SparkSession, base: str) -> DataFrame:
    return dedup.keep_first(load(spark, base), ["email"]).select("row_id", "email")


def dedup_cascade(spark: SparkSession, base: str) -> DataFrame:
    return dedup.dedup_cascade(load(spark, base), [["email"], ["phone"]]).select("row_id", "email", "phone")


def flag_repeat_registrations(spark: SparkSession, base: str) -> DataFrame:
    return dedup.flag_repeats(load(spark, base), ["email"]).select("row_id", "is_repeat")


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    return profile.value_counts(load(spark, base), D.CATEGORY_COLUMNS)


def distinct_values(spark: SparkSession, base: str) -> DataFrame:
    return profile.distinct_values(load(spark, base), D.DOMAIN_COLUMNS)


def key_cardinality(spark: SparkSession, base: str) -> DataFrame:
    return profile.key_cardinality(load(spark, base), D.KEY_CANDIDATES)


def approx_key_cardinality(spark: SparkSession, base: str) -> DataFrame:
    return profile.approx_key_cardinality(load(spark, base), D.KEY_CANDIDATES)


def head_rows(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    return load(spark, base).orderBy("row_id").limit(n)


def excluded_session_count(spark: SparkSession, base: str) -> DataFrame:
    return clean.count_containing(load(spark, base), "session_raw", D.CANCELLED_SESSION)


def attended() -> F.Column:
    return F.col("attended") == D.YES


def overall_attendance_rate(spark: SparkSession, base: str) -> DataFrame:
    return rates.rate(clean_registrations(load(spark, base)), attended(), "n_attended", "n_rows", "attendance_pct")


def repeat_registration_rate(spark: SparkSession, base: str) -> DataFrame:
    flagged = dedup.flag_repeats(exclude_cancelled(load(spark, base)), ["email"])
    rep, att = F.col("is_repeat"), attended()
    c = flagged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(rep).alias("n_repeat"),
        F.count_if(~rep).alias("_n_first"),
        F.count_if(~rep & att).alias("_a_first"),
        F.count_if(rep & att).alias("_a_repeat"),
    )
    return c.select(
        "n_rows",
        "n_repeat",
        half_up_pct("n_repeat", "n_rows").alias("repeat_pct"),
        half_up_pct("_a_first", "_n_first").alias("first_attended_pct"),
        half_up_pct("_a_repeat", "n_repeat").alias("repeat_attended_pct"),
    )


def attendance_by_channel(spark: SparkSession, base: str) -> DataFrame:
    return rates.rate_by(registrants(load(spark, base)), "channel", attended())


def no_line_expr() -> F.Column:
    """Registrant without a LINE id, outside the two sentinel-derived channels."""
    return F.col("line_id").isNull() & ~F.col("channel").isin(D.CHANNEL_LEAD_LIST, D.CHANNEL_TICKETING)


def missing_line_id_rate(spark: SparkSession, base: str) -> DataFrame:
    return rates.rate(registrants(load(spark, base)), no_line_expr(), "n_missing", "n_rows", "missing_pct")


def no_line_attendance_distribution(spark: SparkSession, base: str) -> DataFrame:
    df = registrants(load(spark, base))
    no_line = no_line_expr()
    a = F.col("attended")
    c = df.agg(
        F.count_if(no_line).alias("nl"),
        F.count_if(no_line & (a == D.YES)).alias("nl_yes"),
        F.count_if(no_line & (a == D.NO)).alias("nl_no"),
        F.count(F.lit(1)).alias("al"),
        F.count_if(a == D.YES).alias("al_yes"),
        F.count_if(a == D.NO).alias("al_no"),
    )
    rows = F.array(
        F.struct(F.lit("no_line").alias("cohort"), F.lit(D.YES).alias("attended"), F.col("nl_yes").alias("n"), F.col("nl").alias("n_cohort")),
        F.struct(F.lit("no_line").alias("cohort"), F.lit(D.NO).alias("attended"), F.col("nl_no").alias("n"), F.col("nl").alias("n_cohort")),
        F.struct(F.lit("all").alias("cohort"), F.lit(D.YES).alias("attended"), F.col("al_yes").alias("n"), F.col("al").alias("n_cohort")),
        F.struct(F.lit("all").alias("cohort"), F.lit(D.NO).alias("attended"), F.col("al_no").alias("n"), F.col("al").alias("n_cohort")),
    )
    return c.select(F.explode(rows).alias("r")).select("r.*").withColumn("share_pct", half_up_pct("n", "n_cohort"))


def line_id_attendance_ztest(spark: SparkSession, base: str) -> DataFrame:
    return rates.two_proportion_ztest(registrants(load(spark, base)), no_line_expr(), attended())


def weekday_attendance_lift(spark: SparkSession, base: str) -> DataFrame:
    df = clean_registrations(load(spark, base)).where(F.col("weekday").isNotNull())
    weekend = F.col("weekday").isin(*D.WEEKEND)
    att = attended()
    c = df.agg(
        F.count_if(~weekend).alias("n_weekday"),
        F.count_if(~weekend & att).alias("n_attended_weekday"),
        F.count_if(weekend).alias("n_weekend"),
        F.count_if(weekend & att).alias("n_attended_weekend"),
    )
    wd = F.col("n_attended_weekday") / F.col("n_weekday")
    we = F.col("n_attended_weekend") / F.col("n_weekend")
    lift = F.when((F.col("n_weekday") > 0) & (F.col("n_attended_weekend") > 0), wd / we)
    return c.select(
        "n_weekday",
        "n_attended_weekday",
        half_up_pct("n_attended_weekday", "n_weekday").alias("weekday_pct"),
        "n_weekend",
        "n_attended_weekend",
        half_up_pct("n_attended_weekend", "n_weekend").alias("weekend_pct"),
        lift.cast("double").alias("lift"),
    )


def attendance_report(spark: SparkSession, base: str) -> DataFrame:
    df = clean_full(load(spark, base))
    return crosstab_margins(df, D.REPORT_DIMS, "attended", measure=F.col("occupation"))
