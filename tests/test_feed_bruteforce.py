"""Feed questions without reference SQL, checked against plain-Python versions
computed over the small table collected in the test."""

import json
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from postlake.plans import feed
from tests.helpers import norm_rows


@pytest.fixture(scope="module")
def messages(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "feed_messages.parquet")).select("seq", "value").collect()
    out = []
    for r in rows:
        try:
            obj = json.loads(r["value"], parse_float=Decimal, parse_int=Decimal)
        except (TypeError, ValueError):
            continue
        if isinstance(obj, dict) and obj.get("id") is not None:
            out.append((r["seq"], obj))
    return out


def _kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, Decimal):
        t = v.as_tuple()
        integral = t.exponent == 0 and -(2 ** 63) <= v < 2 ** 63
        return "bigint" if integral else "double"
    if isinstance(v, str):
        return "string"
    return None


def _walk(v, path, acc):
    if v is None:
        return
    if isinstance(v, dict):
        for k, x in v.items():
            _walk(x, f"{path}.{k}" if path else k, acc)
    elif isinstance(v, list):
        for x in v:
            _walk(x, path + "[]", acc)
    else:
        acc[path].add(_kind(v))


def test_infer_feed_schema_matches_python(spark, sf001, messages):
    acc = defaultdict(set)
    for _, obj in messages:
        _walk(obj, "", acc)
    want = {}
    for path, kinds in acc.items():
        if kinds == {"bigint"}:
            want[path] = "bigint"
        elif kinds <= {"bigint", "double"}:
            want[path] = "double"
        elif kinds == {"boolean"}:
            want[path] = "boolean"
        else:
            want[path] = "string"
    got = {r["field"]: r["type"] for r in feed.infer_feed_schema(spark, sf001).collect()}
    assert got == want


def _canon(v):
    """Key order, formatting and escapes removed; a null member equals a missing one."""
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items() if x is not None))
    if isinstance(v, list):
        return ("[",) + tuple(_canon(x) for x in v)
    return v


def test_delivery_duplicates_matches_python(spark, sf001, messages):
    per_id = defaultdict(lambda: {"n": 0, "versions": set(), "lo": None, "hi": None})
    for seq, obj in messages:
        d = per_id[int(obj["id"])]
        d["n"] += 1
        d["versions"].add(_canon(obj))
        d["lo"] = seq if d["lo"] is None else min(d["lo"], seq)
        d["hi"] = seq if d["hi"] is None else max(d["hi"], seq)
    got = {r["id"]: r for r in feed.delivery_duplicates(spark, sf001).collect()}
    assert set(got) == set(per_id)
    for i, d in per_id.items():
        g = got[i]
        assert (g["deliveries"], g["versions"], g["first_seq"], g["last_seq"]) == (d["n"], len(d["versions"]), d["lo"], d["hi"])


def _created_date(text):
    import datetime as dt
    import re

    if not isinstance(text, str) or not re.match(r"^[A-Za-z]{3} ", text):
        return None
    try:
        ts = dt.datetime.strptime(text[4:], "%b %d %H:%M:%S %z %Y")
    except ValueError:
        return None
    return ts.astimezone(dt.timezone.utc).date()


def test_curate_incremental_run_matches_python(spark, sf001):
    from postlake.plans import jobs

    def data_file(p):
        return not p.rsplit("/", 1)[-1].startswith(("_", "."))

    listed = {r["path"] for r in spark.read.parquet(os.path.join(sf001, "raw_files.parquet")).collect()
              if data_file(r["path"])}
    committed = {r["path"] for r in spark.read.parquet(os.path.join(sf001, "bookmarks.parquet")).collect()}
    fresh = listed - committed
    rows = spark.read.parquet(os.path.join(sf001, "feed_messages.parquet")).select("path", "value").collect()
    seen = {}
    for r in rows:
        if r["path"] not in fresh or r["value"] is None or not r["value"].strip():
            continue
        try:
            obj = json.loads(r["value"], parse_float=Decimal, parse_int=Decimal)
        except ValueError:
            continue
        if isinstance(obj, dict):
            seen.setdefault(_canon(obj), obj)

    def num(v):
        return int(v) if isinstance(v, Decimal) else None

    want = norm_rows(
        (num(o.get("id")), num((o.get("user") or {}).get("id")), o.get("created_at"), _created_date(o.get("created_at")),
         num(o.get("repost_count")), num(o.get("favorite_count")), num((o.get("user") or {}).get("statuses_count")))
        for o in seen.values())
    got = norm_rows(jobs.curate_incremental_run(spark, sf001).collect())
    assert got == want
