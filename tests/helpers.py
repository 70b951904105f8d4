import datetime as dt
import math

from postlake.plans import curated, feed, jobs, language, layout, rawzone, specs, trends
from postlake.streaming import feed_jobs

QUERY_MODULES = (curated, specs, feed, rawzone, jobs, layout, language, feed_jobs, trends)


def query_function(name):
    for mod in QUERY_MODULES:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm_value(x) for x in v))
    if v is None:
        return ("n", None)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def norm_rows(rows):
    return sorted(tuple(norm_value(x) for x in r) for r in rows)


def duck_connect(data_dir):
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con
