"""Mixing sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.common import running_total, stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, most_repeats: float) -> DataFrame:
    """Words to take of each source: ``(source, source_size, target)``.

    ``sizes`` has a row per source.  Sources in code-point order, null last,
    get the ``weights`` in turn and split ``share`` times all words by them.
    No source gives more than ``most_repeats`` times its words; what it can't
    give goes to the others by weight.  Sources are sorted by how soon they
    run out, so one running sum finds which of them do.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    s = (sizes.withColumn("_w", F.element_at(cycle, (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int")))
         .withColumn("_most", F.col("source_size") * F.lit(float(most_repeats))))
    everything = Window.partitionBy()
    sooner = Window.orderBy(F.col("_most") / F.col("_w"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
    level = ((F.col("_budget") - F.coalesce(F.sum("_most").over(sooner), F.lit(0.0)))
             / (F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(sooner), F.lit(0.0))))
    s = s.withColumn("_full", F.col("_most") <= F.col("_w") * level)
    rest = F.sum(F.when(~F.col("_full"), F.col("_w"))).over(everything)
    spent = F.coalesce(F.sum(F.when(F.col("_full"), F.col("_most"))).over(everything), F.lit(0.0))
    return s.select("source", "source_size", F.when(F.col("_full"), F.col("_most"))
                    .otherwise(F.col("_w") * (F.col("_budget") - spent) / rest).alias("target"))


def mix_sources(docs: DataFrame, weights: list[int] = (3, 1, 2), share: float = 1.5,
                most_repeats: float = 2.0) -> DataFrame:
    """How many words of every document a weighted mix takes.

    Documents get a hash-random place within their source.  A source is
    read from its first place on, again from the start if its target exceeds
    it, and cut exactly at its target, so at most one document per source is
    taken in part.  Running sums over hash ranges find the cut without
    sorting a source in one task.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns ``doc_id, size, source_size, target, taken``, a row per input
    row.  A null text has size 0; a null source is a source; rows that repeat
    an id are separate rows whose order among themselves is by size.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(per_source, list(weights), share, most_repeats).withColumnRenamed("source", "_source")
    placed = running_total(sized, "source", "size", ["doc_id", "size"], "_before")
    cut = placed.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - epochs * F.col("source_size") - F.col("_before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return cut.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it
    whole, and once more up to the word where its source's budget ends.

    ``mix`` has a row per ``doc_id``; columns stay those of ``docs``, with
    ``n_chars``, if there, following a cut text.  Documents without words
    take part in no mix and go.
    """
    plan = mix.where("taken > 0").groupBy("doc_id").agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    # Held in one struct, the documents' columns can have any names.
    copies = docs.select(F.struct("*").alias("doc")).join(plan, F.col("doc.doc_id") == plan["doc_id"]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    # Split where a word ends, so that the pieces joined again are the text.
    pieces = F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(words == F.col("size"), F.col("doc.text")).otherwise(F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), ""))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(words == F.col("size"), F.col("doc.n_chars")).otherwise(F.length(text).cast(docs.schema["n_chars"].dataType))
    return copies.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
