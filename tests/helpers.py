import datetime
import decimal

import duckdb


def norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(base: str, sql: str, views: dict[str, str] | None = None):
    """Rows of ``sql`` over the tables in ``base`` and ``views``, which has the
    SQL of each view by name."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("registrations", "enrollments", "profiles", "page_hits"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    for name, text in (views or {}).items():
        con.sql(f"CREATE VIEW {name} AS {text}")
    return con.sql(sql).fetchall()
