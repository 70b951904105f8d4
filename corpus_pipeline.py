"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each is a function ``(spark, docs,
tables_dir)`` over the documents its predecessor kept; ``run`` writes every
step's result as Parquet to the shared folder and reads it back, so a lost
executor never repeats a finished step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.common import stored
from postlake.llm.exact_dedup import exact_duplicates
from postlake.llm.mixing import apply_mix, mix_sources
from postlake.llm.packing import pack_documents
from postlake.llm.quality import keep_good
from postlake.llm.queries import tokenizer_dir
from postlake.llm.shingle_join import near_duplicates
from postlake.session import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read_table(spark, tables_dir, "labels"))


def own_id(columns: list[str]) -> str:
    """A name for the ids that documents came with which none of their columns has."""
    name = "_own_id"
    while name.lower() in {c.lower() for c in columns}:
        name += "_"
    return name


def with_row_keys(docs: DataFrame, nulls_last: bool = False) -> DataFrame:
    """The documents with a ``doc_id`` that no two rows share and that sorts
    like the ids they came with, which a column named by ``own_id`` keeps.

    Ids that are unique serve themselves.  If some are missing or used again,
    the rows are numbered in order of id and stored, so the numbers stay.
    """
    own = own_id(docs.columns)
    rows = docs.withColumn(own, F.col("doc_id"))
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return rows
    order = F.asc_nulls_last(own) if nulls_last else F.asc_nulls_first(own)
    placed = rows.withColumn("doc_id", F.monotonically_increasing_id()).orderBy(order, "doc_id")
    return stored(placed.withColumn("doc_id", F.monotonically_increasing_id()), "row-keys")


def with_own_ids(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Undo ``with_row_keys``."""
    own = own_id(columns)
    return rows.select(*[F.col(own).alias(c) if c == "doc_id" else F.col(f"`{c}`") for c in columns])


def without(rows: DataFrame, copies: DataFrame, name: str) -> DataFrame:
    """The rows whose ``doc_id`` is not among ``copies``.

    The ids are stored first.  So Spark knows their size, and shuffles the
    texts only if the ids are too many to be sent to every task.
    """
    gone = stored(copies.select(F.col("doc_id").alias("_copy")), name)
    return rows.join(gone, rows["doc_id"] == gone["_copy"], "left_anti")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row, one with the largest id, of each group of identical texts."""
    rows = with_row_keys(docs)
    return with_own_ids(without(rows, exact_duplicates(rows).where("not kept"), "copies"), docs.columns)


def separate_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row, one with the smallest id, of each group of near duplicates:
    five-word shingles with a Jaccard similarity of 0.8 or more."""
    rows = with_row_keys(docs, nulls_last=True)
    near = near_duplicates(rows, words=5, percent=80).where("doc_id <> component_id")
    return with_own_ids(without(rows, near, "near-copies"), docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources mixed 3 : 1 : 2 to 150 % of all words: documents taken twice
    are two rows, and the last of a source ends where its budget does."""
    rows = with_row_keys(docs)
    return with_own_ids(apply_mix(rows, mix_sources(rows)), docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_dir())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", separate_documents),
    ("mixing sources to target weights", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's rows."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "stage-" + "".join(c if c.isalnum() else "-" for c in name.lower()))
    return docs
