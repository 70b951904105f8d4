"""How far the sources of a corpus are apart in their choice of words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.common import stored

COUNTS = "lang string, source string, term binary, n bigint, docs bigint"
PARTIAL = "lang string, source string, item string, value bigint"
UNITS = 1_000_000_000  # shares are whole numbers of billionths, so every sum is exact

# Bytes of a term stay (A-Z in lower case); all others separate terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 32 for b in range(256)).lower()

# The same result stated as one query, for tables that fit one machine.
SOURCE_DIVERGENCE_SQL = """
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM docs),
terms AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3),
langs AS (SELECT lang, count(*) AS v, sum(n) AS total FROM terms GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM docs),
found AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN terms USING (lang, term) GROUP BY ALL),
sizes AS (SELECT lang, source, coalesce(sum(n), 0) AS total FROM groups LEFT JOIN found USING (lang, source) GROUP BY ALL),
shares AS (
  SELECT s.lang, s.source, t.term, coalesce(f.n, 0) AS n,
         1 + 1000000000::HUGEINT * (coalesce(f.n, 0) + 1) // (s.total + l.v)::HUGEINT AS p,
         1 + 1000000000::HUGEINT * (t.n + 1) // (l.total + l.v)::HUGEINT AS q
  FROM sizes s JOIN langs l USING (lang) JOIN terms t USING (lang) LEFT JOIN found f USING (lang, source, term)),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
every AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM every QUALIFY part = 'pair' OR rank <= 200
"""


def text_terms(text: bytes, piece: int = 8_000_000) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in lists, one for about every ``piece`` bytes."""
    text = text.translate(TERM_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + piece)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch], most_held: int = 800_000) -> Iterator[pa.RecordBatch]:
    """Add up terms per group before anything is shuffled.  Every group also
    gets an empty term without occurrences, so that none is lost."""
    held: dict[tuple, tuple[Counter, Counter]] = {}

    def flush():
        for (lang, source), (counts, docs) in held.items():
            terms = [b"", *counts]
            for i in range(0, len(terms), 50_000):
                some = terms[i:i + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(some), pa.string()), pa.array([source] * len(some), pa.string()), pa.array(some, pa.binary()),
                     pa.array([counts[t] for t in some], pa.int64()), pa.array([docs[t] for t in some], pa.int64())],
                    ["lang", "source", "term", "n", "docs"])
        held.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            counts, docs = held.setdefault((lang, source), (Counter(), Counter()))
            size -= len(counts)
            seen = set()
            for terms in text_terms(text.as_py()):
                counts.update(terms)
                new = set(terms) - seen
                docs.update(new)
                seen |= new
            size += len(counts) + 1
            if size > most_held:
                yield from flush()
                size = 0
    yield from flush()


def share(n: str, total: str, kept: str) -> Column:
    """The smoothed share of a term that occurs ``n`` times, in billionths."""
    return F.expr(f"1 + {UNITS} * cast({n} + 1 as decimal(20, 0)) div ({total} + {kept})").cast("long")


def _compare_cell(key: tuple, table: pa.Table) -> pa.Table:
    """Partial divergences of one cell: all groups of two blocks over the
    terms of one block."""
    lang, first, second = (k.as_py() for k in key[:3])
    own = table["own"].to_numpy()

    def side(block: int) -> tuple[list[str], np.ndarray]:
        rows = table.filter(pa.array(own == block))
        shares = np.repeat(rows["absent"].to_numpy()[:, None], rows["width"][0].as_py(), axis=1)
        for i, (at, p) in enumerate(zip(rows["at"], rows["p"])):
            if at.is_valid:
                shares[i, at.values.to_numpy()] = p.values.to_numpy()
        return rows["source"].to_pylist(), shares

    out: tuple[list, list, list] = ([], [], [])
    if first in own and second in own:
        names, p = side(first)
        others, q = (names, p) if first == second else side(second)
        for name, mine in zip(names, p):
            square = (mine - q) ** 2
            here = [(name, other, v) for other, v in zip(others, (square // q).sum(1).tolist()) if other != name]
            if first != second:
                here += [(other, name, v) for other, v in zip(others, (square // mine).sum(1).tolist())]
            for column, values in zip(out, zip(*here)):
                column.extend(values)
    return pa.table([pa.array([lang] * len(out[0]), pa.string()), pa.array(out[0], pa.string()), pa.array(out[1], pa.string()),
                     pa.array(out[2], pa.int64())], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200,
                      group_block: int = 32, term_block: int = 4096) -> DataFrame:
    """Compare the word use of every source with the other sources of its
    language, and name the terms that set it apart.

    Takes ``doc_id``, ``text``, ``lang`` and ``source``; other columns are
    ignored and nulls count as empty.  A term is a run of letters, with all
    characters beyond ASCII taken as letters and A-Z in lower case; a language
    keeps the terms that stand in at least ``least_docs`` of its rows.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair`` the
    item is another source and the value its chi-square divergence in
    billionths; in part ``term`` the item is one of the ``top_terms`` terms
    that the source uses more than its language does.  Sources without terms
    are compared too.  Repeated rows count as often as they stand there.  An
    empty table gives no rows.

    The comparison is a cube: groups are dealt to blocks of about
    ``group_block`` and terms to blocks of about ``term_block``.  A task owns
    one cell (group block, group block, term block), gets the slices of both
    sides and adds up the divergence over its terms only; the cells' partial
    sums are then added along the term axis.  So no task holds a whole
    source or vocabulary, whatever their sizes.
    """
    words = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = stored(words.mapInArrow(_count_terms, COUNTS).groupBy("lang", "source", F.col("term").cast("string").alias("term"))
                    .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")

    kept = stored(counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                  .where(F.col("docs") >= least_docs).drop("docs"), "kept-terms")
    # Stored, so that the planner knows how small they are and needs no shuffle by language.
    langs = stored(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_n").alias("lang_total")), "languages")
    inside = Window.partitionBy("lang", "term_part").orderBy("term")
    terms = stored(kept.join(langs, "lang")
                   .withColumn("term_part", F.pmod(F.xxhash64("term"), F.ceil(F.col("kept") / term_block)).cast("int"))
                   .withColumn("at", F.row_number().over(inside) - 1), "terms")
    found = stored(counts.drop("docs").join(terms, ["lang", "term"]), "found-terms")

    sizes = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    per_lang = stored(counts.where("term = ''").groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / group_block).alias("blocks")), "languages")
    groups = (counts.where("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left").join(per_lang, "lang")
              .join(langs, "lang", "left").fillna(0, ["total", "kept"])
              .withColumn("own", F.pmod(F.xxhash64("source"), F.col("blocks")).cast("int"))
              .withColumn("absent", F.when(F.col("kept") > 0, share("0", "total", "kept")).otherwise(1)))
    groups = stored(groups, "groups")

    widths = terms.groupBy("lang", "term_part").agg(F.count(F.lit(1)).cast("int").alias("width"))
    with_share = found.join(groups.select("lang", "source", "total"), ["lang", "source"]).withColumn("p", share("n", "total", "kept"))
    filled = (with_share.groupBy("lang", "source", "term_part").agg(F.collect_list(F.struct("at", "p")).alias("slots"))
              .select("lang", "source", "term_part", F.col("slots.at").alias("at"), F.col("slots.p").alias("p")))
    slices = (groups.join(widths, "lang", "left").fillna(0, ["width", "term_part"])
              .join(filled, ["lang", "source", "term_part"], "left")
              .withColumn("other", F.explode(F.expr("sequence(0, cast(blocks as int) - 1)"))))
    cells = slices.select("lang", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "term_part",
                          "own", "source", "absent", "width", "at", "p")
    pairs = (cells.groupBy("lang", "first", "second", "term_part").applyInArrow(_compare_cell, PARTIAL)
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    apart = (with_share.withColumn("q", share("lang_n", "lang_total", "kept")).where("p > q")
             .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").union(ranked(apart, "term").where(F.col("rank") <= top_terms))
