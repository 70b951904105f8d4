"""Threads and author ranks on rows made up for the tests."""

import numpy as np
from pyspark.sql import DataFrameWriter

from postlake.operators.graph import page_rank
from postlake.plans import networks

POSTS = ("id bigint, in_reply_to_status_id bigint, in_reply_to_user_id bigint, user struct<id:bigint>, "
         "entities struct<user_mentions:array<struct<id:bigint>>>")


def _save(spark, root, rows):
    spark.createDataFrame(rows, POSTS).write.parquet(f"{root}/posts.parquet")


def test_reply_threads(spark, tmp_path):
    chain = [(i, i - 1, None, None, None) for i in range(101, 140)]
    rows = chain + [(8, 5, None, None, None), (9, 5, None, None, None), (9, 5, None, None, None), (10, 10, None, None, None),
                    (11, 12, None, None, None), (12, 11, None, None, None), (12, 9, None, None, None), (20, None, None, None, None)]
    _save(spark, tmp_path, rows)
    got = {r["id"]: (r["thread_id"], r["thread_posts"]) for r in networks.reply_threads(spark, str(tmp_path)).collect()}
    want = {i: (100, 39) for i in range(101, 140)} | {i: (5, 4) for i in (8, 9, 11, 12)} | {10: (10, 1), 20: (20, 1)}
    assert got == want


def test_author_influence_solves_the_rank_equations(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(i, None, int(rng.integers(1, 9)) if i % 3 else None, (int(rng.integers(1, 7)),),
             ([(int(rng.integers(1, 12)),), (None,)],)) for i in range(60)]
    rows += rows[:5] + [(99, None, 50, None, None), (98, None, None, (60,), (None,))]
    _save(spark, tmp_path, rows)
    got = {r["user_id"]: r for r in networks.author_influence(spark, str(tmp_path)).collect()}
    posts: dict[tuple[int, int], set] = {}
    authors = set()
    for post, _, answered, user, entities in rows:
        others = [answered, *[m[0] for m in (entities and entities[0]) or []]]
        authors |= {x for x in [user and user[0], *others] if x is not None}
        for b in others:
            if user and b is not None and b != user[0]:
                posts.setdefault((user[0], b), set()).add(post)
    at = {a: i for i, a in enumerate(sorted(authors))}
    n = len(at)
    step = np.zeros((n, n))
    for (a, b), ids in posts.items():
        step[at[b], at[a]] = len(ids)
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.where(out > 0, out, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    assert set(got) == authors
    for a, i in at.items():
        assert abs(got[a]["rank"] - want[i]) <= 1e-4 * want[i]
        assert got[a]["pointed_by"] == sum(b == a for _, b in posts)


def test_page_rank_sends_no_step_through_the_driver(spark, monkeypatch):
    plans = []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **b: (
        plans.append(self._df._jdf.queryExecution().executedPlan().toString()) if "/step=" in path else None, write(self, path, *a, **b))[1])
    nodes = spark.range(1, 5).withColumnRenamed("id", "node")
    links = spark.createDataFrame([(1, 2, 1), (2, 3, 2), (3, 1, 1), (4, 1, 1)], "a bigint, b bigint, w bigint")
    ranks = {r["node"]: r["rank"] for r in page_rank(nodes, links).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9 and min(ranks, key=ranks.get) == 4
    assert len(plans) > 10 and not any("Broadcast" in plan for plan in plans)


def test_repost_cascades_equal_a_search_from_each_original(spark, tmp_path):
    rng = np.random.default_rng(5)
    # Random links with circles and ids of several versions, a long chain, a post that reposts itself, and rows without ids.
    links = [(int(a), int(b)) for a, b in rng.integers(1, 60, (55, 2))] + [(i, i - 1) for i in range(101, 140)] + [(200, 200), (None, 5), (201, None)]
    rows = [(a, b, (int(rng.integers(1, 6)),) if i % 4 else None) for i, (a, b) in enumerate(links)]
    rows += rows[:9] + [(101, None, (77,))]
    spark.createDataFrame(rows, "id bigint, reposted_status_id bigint, user struct<id:bigint>").write.parquet(f"{tmp_path}/posts.parquet")
    got = {r["original_id"]: tuple(r)[1:] for r in networks.repost_cascades(spark, str(tmp_path)).collect()}
    above: dict[int, set] = {}
    for a, b in links:
        if a is not None and b is not None:
            above.setdefault(b, set()).add(a)
    inner = {a for a, b in links if b is not None}
    want = {}
    for original in set(above) - inner:
        steps, frontier = {original: 0}, [original]
        while frontier:
            frontier = sorted({a for x in frontier for a in above.get(x, ()) if a not in steps})
            steps |= {a: max(steps.values()) + 1 for a in frontier}
        steps.pop(original)
        authors = {u[0] for a, _, u in rows if a in steps and u}
        want[original] = (len(steps), sum(n == 1 for n in steps.values()), max(steps.values()), len(authors))
    assert got == want and got[100][:3] == (39, 1, 39)
