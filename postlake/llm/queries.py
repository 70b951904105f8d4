"""The corpus operators applied to stored tables.

Each function takes a session and the folder of the tables ``documents``,
``labels`` and ``embeddings`` and returns the operator's rows in digest form:
ids, counts, spans and checksums instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import (divergence, exact_dedup, language_id, licenses, mixing, packing, quality, secrets, shingle_join,
                          toxicity, vector_dedup)
from postlake.session import read_table

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def secret_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts and spans of the fixed patterns, and all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into sequences of 2048 tokens, a row per piece."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir(), capacity=2048)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.9, with their groups."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), least_cosine=0.9)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"))


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with identical texts; the largest id of each group stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; good from 0.7 on."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), threshold=0.7)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words a 3 : 1 : 2 mix of the sources takes of every document, 150 % of all words together."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most_repeats=2.0)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices found in documents, with coverage and span."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of 4-word shingles have a Jaccard similarity of 0.85 or more, grouped."""
    return shingle_join.near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=85)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; toxic from 0.3 on."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), threshold=0.3)


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each apart."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))
