"""Value cleaning: exclusion filters, channel assignment, canonical spellings,
sentinel nulling, ordered forward fill and session-label splitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_exclude_containing(df: DataFrame, col: str, substring: str) -> DataFrame:
    """Drop rows whose ``col`` contains ``substring``; null rows are kept."""
    c = F.col(col)
    return df.where(c.isNull() | ~c.contains(substring))


def count_containing(df: DataFrame, col: str, substring: str) -> DataFrame:
    """One row: rows whose ``col`` contains ``substring`` and all rows."""
    return df.agg(
        F.count_if(F.col(col).contains(substring)).alias("n_matching"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def first_match(rules: Sequence[tuple[Column, Column | str]], otherwise: Column) -> Column:
    """CASE WHEN chain: the first rule whose condition holds gives the value."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return otherwise if expr is None else expr.otherwise(otherwise)


def canonicalize(df: DataFrame, mappings: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Whole-value replacement per column; other values, null included, stay.

    Small alias maps become a CASE expression; the result is idempotent when
    no canonical value is itself an alias.
    """
    cols = {}
    for col, mapping in mappings.items():
        c = F.col(col)
        rules = [(c == F.lit(old), new) for old, new in mapping.items()]
        cols[col] = first_match(rules, c)
    return df.withColumns(cols)


def sentinel_to_null(df: DataFrame, key: str, sentinels: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Where ``key`` holds a sentinel, null every text cell equal to it.

    ``cols`` limits which columns are nulled; by default every string column.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    k = F.col(key)
    is_sentinel = k.isin(list(sentinels))
    return df.withColumns({c: F.when(is_sentinel & (F.col(c) == k), F.lit(None)).otherwise(F.col(c)) for c in cols})


def forward_fill(df: DataFrame, cols: Sequence[str], order: str = "row_id", bucket_bits: int = 20) -> DataFrame:
    """Fill each null in ``cols`` with the nearest earlier non-null value in
    ``order``, over the whole table; leading nulls stay null.

    A single global window would run in one task. Instead rows are bucketed by
    ``order >> bucket_bits`` (at most 2^bucket_bits rows per bucket), filled
    within their bucket, and a bucket's leading nulls take the value carried
    from earlier buckets. The carry table has one row per non-empty bucket, so
    it stays tiny next to the data and is joined back by bucket key (adaptive
    execution broadcasts it when it is small enough).
    """
    bucket = F.shiftright(F.col(order), bucket_bits)
    b = df.withColumn("_bucket", bucket)
    local_w = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = b.withColumns({c: F.last(c, ignorenulls=True).over(local_w) for c in cols})

    lasts = b.groupBy("_bucket").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_last_{c}") for c in cols]
    )
    carry_w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carries = lasts.select(
        "_bucket", *[F.last(f"_last_{c}", ignorenulls=True).over(carry_w).alias(f"_carry_{c}") for c in cols]
    )
    out = filled.join(carries, "_bucket", "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_carry_{c}")) for c in cols}).select(*df.columns)


def split_session(df: DataFrame, col: str, prefix_chars: int = 2) -> DataFrame:
    """Split ``<label>｜<date>（<weekday>）<venue>`` into city, session_date,
    weekday and venue.

    The city is the label's first ``prefix_chars`` characters. A missing piece
    is null and spaces are kept. Only the full-width separators split.
    """
    c = F.col(col)
    parts = F.split(c, "｜", 2)
    label = F.get(parts, 0)
    after = F.get(parts, 1)
    date_rest = F.split(after, "（", 2)
    wd_rest = F.split(F.get(date_rest, 1), "）", 2)
    city = F.when(F.length(label) >= prefix_chars, F.substring(label, 1, prefix_chars))
    return df.withColumns(
        {
            "city": city,
            "session_date": F.get(date_rest, 0),
            "weekday": F.get(wd_rest, 0),
            "venue": F.get(wd_rest, 1),
        }
    )
