"""A manifest that proves which documents a dataset holds.

Every document is a leaf of a hash tree.  Who knows the root can check one
document with a few sibling digests, without the rest of the dataset.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.common import running_total, stored

FAN = 8  # nodes that share a parent
HEIGHT = 4  # levels that one task reduces
BLOCK = FAN**HEIGHT
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LOWEST_ID = -(2**63)


def sized(value: Column) -> Column:
    """A value with its UTF-8 length before it, or ``-`` for null, so that no
    two lists of values read alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def digest(*values: Column) -> Column:
    return F.sha2(F.concat(*map(sized, values)), 256)


def hashed(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def with_places(rows: DataFrame) -> DataFrame:
    """Add ``at``, the place of every row in its ``tree`` in order of ``id``,
    and ``n``, the rows of that tree, without sorting the rows.

    Takes ``row`` (unique), ``tree``, ``id`` and ``leaf``.  The ids of a tree
    are a bitmap cut into words of 64 bits, of which only those with an id are
    kept.  Above the words stands a directory of counts, 512 nodes to a parent,
    that tells how many ids lie before each word; the place of a row is that
    number and the bits before its own.  Rows that share an id follow each
    other by checksum of their leaf.
    """
    per_id = rows.groupBy("tree", "id").agg(F.count(F.lit(1)).alias("n"))
    node, bit = F.shiftright("id", 6).alias("node"), F.expr("cast(id & 63 as int)")
    words = stored(per_id.withColumn("bit", bit).groupBy("tree", node).agg(
        F.expr("bit_or(shiftleft(1L, bit))").alias("bits"), F.sum("n").alias("n"),
        F.collect_list(F.when(F.col("n") > 1, F.struct("bit", (F.col("n") - 1).alias("more")))).alias("repeats")), "id-bitmaps")

    directory = [words.select("tree", "node", "n")]
    low, high = words.agg(F.min("node"), F.max("node")).first()
    while low is not None and high - low >= 512:
        low, high = low >> 9, high >> 9
        directory.append(directory[-1].groupBy("tree", F.shiftright("node", 9).alias("node")).agg(F.sum("n").alias("n")))
    before = None
    for level in reversed(directory):
        above = Window.partitionBy("tree", "parent").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
        level = (level.withColumn("parent", F.shiftright("node", 9) if before else F.lit(0))
                 .withColumn("before", F.coalesce(F.sum("n").over(above), F.lit(0))).drop("n"))
        if before:
            start = before.select("tree", F.col("node").alias("parent"), F.col("before").alias("start"))
            level = level.join(start, ["tree", "parent"]).withColumn("before", F.col("before") + F.col("start")).drop("start")
        before = level.drop("parent")
    sizes = words.groupBy("tree").agg(F.sum("n").alias("n"))
    index = stored(words.drop("n").join(before, ["tree", "node"]).join(sizes, "tree"), "id-ranks")

    earlier = F.expr("before + bit_count(bits & ~shiftleft(-1L, bit))"
                     " + aggregate(filter(repeats, r -> r.bit < bit), 0L, (sum, r) -> sum + r.more)")
    placed = (rows.withColumn("node", node).withColumn("bit", bit).join(index, ["tree", "node"])
              .withColumn("at", earlier).drop("node", "bit", "bits", "before", "repeats"))
    if words.where(F.size("repeats") > 0).isEmpty():
        return placed
    shared = rows.join(per_id.where("n > 1").drop("n"), ["tree", "id"]).withColumn("one", F.lit(1))
    leaves = shared.groupBy("tree", "id", "leaf").agg(F.count(F.lit(1)).alias("copies"))
    leaves = leaves.withColumn("same_id", F.concat_ws(" ", "id", "tree"))
    first = running_total(leaves, "same_id", "copies", ["leaf"], "first").select("tree", "id", "leaf", "first")
    after = (running_total(shared, "leaf", "one", ["row"], "copy").join(first, ["tree", "id", "leaf"])
             .select("row", (F.col("first") + F.col("copy")).alias("after")))
    return placed.join(after, "row", "left").withColumn("at", F.col("at") + F.coalesce("after", F.lit(0))).drop("after")


def _levels(nodes: list[str], n: int) -> list[list[str]]:
    """The nodes of a block and their ancestors, level by level, up to the
    one node that stands for the block.  ``n`` counts the nodes of the tree."""
    levels = [nodes]
    while len(levels) <= HEIGHT and n > 1:
        nodes = [hashed(*nodes[i:i + FAN]) for i in range(0, len(nodes), FAN)]
        levels.append(nodes)
        n = -(-n // FAN)
    return levels


def _slots(table: pa.Table) -> pa.Table:
    return table.take(pc.sort_indices(table["at"]))


def _reduce_block(key: tuple, table: pa.Table) -> pa.Table:
    table = _slots(table)
    n = table["n"][0].as_py()
    top = _levels(table["digest"].to_pylist(), n)[-1]
    return pa.table({"tree": [key[0].as_py()], "at": [key[1].as_py()], "n": [-(-n // BLOCK)], "digest": top})


def _siblings(levels: list[list[str]], slot: int) -> list[tuple[str, str]]:
    """What stands left and right of a node in its run, and of its ancestors."""
    out = []
    for nodes in levels[:-1]:
        run = slot - slot % FAN
        out.append(("".join(nodes[run:slot]), "".join(nodes[slot + 1:run + FAN])))
        slot //= FAN
    return out


def _extend_paths(left: pa.Table, right: pa.Table) -> pa.Table:
    """Give the nodes of a block the path of the node above them, with their
    own siblings in front."""
    left, above = _slots(left), right["path"][0].as_py()
    levels = _levels(left["digest"].to_pylist(), left["n"][0].as_py())
    paths = ["".join(f"{a}|{b};" for a, b in _siblings(levels, slot)) + above for slot in range(left.num_rows)]
    return pa.table({"tree": left["tree"], "at": left["at"], "path": paths})


def _prove_leaves(left: pa.Table, right: pa.Table) -> pa.Table:
    left, above = _slots(left), [part.split("|") for part in right["path"][0].as_py().split(";")[:-1]]
    levels = _levels(left["digest"].to_pylist(), left["n"][0].as_py())
    proofs, roots = [], []
    for slot, node in enumerate(left["received"].to_pylist()):
        path = _siblings(levels, slot) + above
        proofs.append(hashed(*(text for pair in path for text in pair)))
        for a, b in path:
            node = hashed(a, node, b)
        roots.append(node)
    return pa.table({"doc_id": left["doc_id"], "tree": left["tree"], "leaf": left["digest"], "proof_sha256": proofs, "folded_root": roots})


def reduce_tree(nodes: DataFrame) -> list[DataFrame]:
    """All passes from ``nodes`` (``tree``, ``at``, ``n``, ``digest``) up to one
    node per tree.  A pass turns slot arrays of 4096 nodes into one each."""
    passes, n = [nodes], nodes.agg(F.max("n")).first()[0] or 1
    while n > 1:
        n = -(-n // BLOCK)
        up = (passes[-1].select("tree", "at", "n", "digest").groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))
              .applyInArrow(_reduce_block, "tree string, at bigint, n bigint, digest string"))
        passes.append(stored(up, "tree-nodes"))
    return passes


def _with_parents(nodes: DataFrame, paths: DataFrame):
    block = F.floor(F.col("at") / BLOCK).alias("block")
    return nodes.groupBy("tree", block).cogroup(paths.groupBy("tree", F.col("at").alias("block")))


def node_paths(passes: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Carry the ``paths`` of the trees' top nodes down to the first pass."""
    for nodes in reversed(passes[:-1]):
        paths = _with_parents(nodes, paths).applyInArrow(_extend_paths, "tree string, at bigint, path string")
    return paths


def numbered(rows: DataFrame, order: Column) -> DataFrame:
    """Add ``at``, the place of every row in the given order.  Parts are sorted
    on their own and start where the parts before them end."""
    placed = stored(rows.orderBy(order).withColumn("_id", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_id", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
              .select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    return (placed.withColumn("part", part).join(starts, "part")
            .withColumn("at", F.col("start") + F.col("_id") - F.shiftleft("part", 33)).drop("part", "start", "_id"))


def merkle_manifest(docs: DataFrame, received_text: str = "text") -> DataFrame:
    """Digests, proofs and roots of all documents, and a check of a copy.

    Takes ``doc_id, source, lang, n_chars, text``; other columns are ignored.
    ``received_text`` names the column with the text as someone else holds it;
    without it, the documents are checked against themselves.

    A leaf is the digest of the five fields.  The leaves of a language stand
    in order of ``doc_id``, and runs of eight nodes become their common digest
    until one is left, the ``subroot``.  The subroots, in order of language,
    become the ``root`` in the same way.  ``proof_sha256`` is the digest of the
    siblings that lead from a leaf to the root; ``folded_root`` is the root that
    follows from them and the received text, and ``verified`` says whether it
    is the right one.

    Nulls in any field are told apart from empty texts, and a missing language
    is a language of its own.  A missing id counts as the lowest.  Every
    repeated row is a leaf.  An empty table gives no rows.
    """
    fields = {name: F.col(name) for name in LEAF_FIELDS}
    leaf = digest(*fields.values())
    received = leaf if received_text == "text" else digest(*{**fields, "text": F.col(received_text)}.values())
    rows = stored(docs.select("doc_id", "lang", leaf.alias("leaf"), received.alias("received"), sized(F.col("lang")).alias("tree"),
                              F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST_ID)).alias("id"),
                              F.monotonically_increasing_id().alias("row")), "leaves")
    leaves = stored(with_places(rows.drop("lang")).select("doc_id", "tree", "at", "n", F.col("leaf").alias("digest"), "received"), "placed-leaves")
    passes = reduce_tree(leaves)

    subroots = passes[-1].select("tree", F.col("digest").alias("subroot"))
    langs = stored(numbered(rows.select("tree", "lang").distinct().join(subroots, "tree"), F.asc_nulls_first("lang")), "subroots")
    count = langs.count()
    tops = reduce_tree(langs.select(F.lit("").alias("tree"), "at", F.lit(count).cast("long").alias("n"), F.col("subroot").alias("digest")))
    top = tops[-1].first()
    root = top["digest"] if top else None
    over_langs = node_paths(tops, tops[-1].select("tree", "at", F.lit("").alias("path")))

    above = langs.join(over_langs.drop("tree"), "at").select("tree", F.lit(0).cast("long").alias("at"), "path")
    proved = _with_parents(leaves, node_paths(passes[1:], above)).applyInArrow(
        _prove_leaves, "doc_id bigint, tree string, leaf string, proof_sha256 string, folded_root string")
    return (proved.join(langs.select("tree", "subroot"), "tree")
            .select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.lit(root)).alias("verified")))
