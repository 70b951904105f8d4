"""Graphs held as tables of links: connected components, ends of chains and PageRank.

All work in steps.  Every step is one table in the shared folder, so a lost
executor never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postlake.session import scratch_path, stored

LINKS_PER_PART = 500_000


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges``; the
    component is its smallest node.  Nodes linked only with themselves are left out.

    Alternates the large-star and small-star steps: each hooks the
    neighbours of a node to the smallest of them, which keeps the number of
    edges from growing and ends in one star per component after about
    log(n) rounds.
    """
    e = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
               .where("u <> v").distinct(), "edges")

    def star(e: DataFrame, large: bool) -> DataFrame:
        near = e.union(e.select("v", "u")) if large else e
        low = near.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
        if large:
            low = low.select("w", F.least("w", "m").alias("m"))
            out = near.where("v > u").join(low, F.col("u") == F.col("w")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        else:
            out = near.join(low, F.col("u") == F.col("w"))
            out = out.select(F.col("v").alias("u"), F.col("m").alias("v")).union(low.select("w", "m"))
        return out.where("u <> v").distinct()

    def mark(e: DataFrame):
        return e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    seen = mark(e)
    for _ in range(max_rounds):
        e = stored(star(star(e, True), False), "edges")
        now = mark(e)
        if now == seen:
            break
        seen = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = e.select(F.col("v").alias("node")).distinct()
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))


def chain_ends(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, end, steps)``: the ends that each node leads to by ``links`` from
    ``a`` to ``b``, and the fewest steps there.  An end has no link out.

    Walks double in length each time, so a chain of a million links takes
    about twenty steps.  Nodes that lead only into a circle have no row.
    """
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("to")).where("node is not null and to is not null").distinct()
    pairs = stored(pairs, "links")
    inner = pairs.select(F.col("node").alias("inner")).distinct()
    first = stored(pairs.join(inner, F.col("to") == F.col("inner"), "left").select("node", "to", F.col("inner").isNull().alias("ends")), "walks")
    walks = first.where("not ends").select("node", "to")
    found = first.where("ends").select("node", F.col("to").alias("end"), F.lit(1).cast("bigint").alias("steps"))
    length, known = 1, found.count()
    while True:
        # A walk of twice the length goes on where one of this length stopped.
        rest = found.select(F.col("node").alias("to"), "end", (F.col("steps") + length).alias("steps"))
        longer = walks.join(rest, ["to"]).select("node", "end", "steps")
        found = stored(found.union(longer).groupBy("node", "end").agg(F.min("steps").alias("steps")), "chain-ends")
        now = found.count()
        if now == known:  # an end farther away would have shown at a node nearer to it
            return found
        walks = stored(walks.join(walks.select(F.col("node").alias("to"), F.col("to").alias("next")), ["to"])
                       .select("node", F.col("next").alias("to")).distinct(), "walks")
        length, known = 2 * length, now


def page_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``(node, rank)`` for every row of ``nodes`` (distinct ``node``), given
    ``links`` from ``a`` to ``b`` with weight ``w``, one row per pair.

    The rank of nodes without links out goes to all nodes alike, which only
    scales the result.  So each node starts with 1, passes on ``damping`` of
    what it last received, and its rank is all it ever held, scaled to a sum
    of 1.  When no node receives more than ``tolerance`` in a step, what is
    still to come changes no rank by a larger share than that.

    The links stay where they are, dealt out by ``a``, and every step moves
    only what nodes pass on.  No step is broadcast: a table sent through the
    driver some seventy times would add up.
    """
    spark = nodes.sparkSession
    totals = links.groupBy(F.col("a").alias("_a")).agg(F.sum("w").alias("_total"))
    shares = stored(links.join(totals, F.col("a") == F.col("_a"))
                    .select("a", "b", (F.col("w") * damping / F.col("_total")).alias("share")), "rank-shares")
    shares = shares.repartition(max(spark.sparkContext.defaultParallelism, shares.count() // LINKS_PER_PART), "a").persist()
    root = scratch_path(spark, "rank")
    nodes.select("node", F.lit(1.0).alias("part")).write.parquet(f"{root}/step=0")
    step, largest = 0, 1.0
    while largest > tolerance:
        last = spark.read.parquet(f"{root}/step={step}")
        step += 1
        received = Observation()
        (shares.join(last.hint("shuffle_hash"), F.col("a") == F.col("node")).groupBy(F.col("b").alias("node"))
         .agg(F.sum(F.col("part") * F.col("share")).alias("part"))
         .observe(received, F.max("part").alias("largest")).write.parquet(f"{root}/step={step}"))
        largest = received.get["largest"] or 0.0
    shares.unpersist()
    held = stored(spark.read.parquet(root).groupBy("node").agg(F.sum("part").alias("held")), "rank-held")
    total = held.agg(F.sum("held")).first()[0]
    return held.select("node", (F.col("held") / F.lit(total)).alias("rank"))
