"""From raw documents to packed training windows, in five stages.

Each stage takes the documents that the one before it kept and decides on all
of them: poor texts go, toxic texts go, one document of each near-duplicate
group stays, live-looking credentials are masked, and what is left is packed
into windows of 2048 tokens. ``run`` writes every stage's result as Parquet to
the session's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.llm import line_quality, packing, secret_scan, simhash, toxicity
from thali.llm.jobs import BYTE_TOKENIZER, training_labels
from thali.llm.shared import read_table, shared_table
from thali.llm.tokens import tokenizer_file


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the count rules and are mostly content lines."""
    return line_quality.drop_bad_texts(docs, line_quality.train_lines(docs, training_labels(spark, sf_dir)))


def toxicity_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't flag."""
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, training_labels(spark, sf_dir)))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials that look live masked and ``n_chars`` following the text."""
    masked = secret_scan.mask_secrets(docs, repository=F.concat_ws("/", "source", "lang"), owner=F.col("source"))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training window.

    Workers still hold memory from earlier stages, so fewer words are kept at hand.
    """
    return packing.pack_documents(docs, tokenizer_file(BYTE_TOKENIZER), end_id=1, capacity=2048, most_words=250_000)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity_filter),
    ("near-duplicate removal", near_dedup),
    ("secret masking", secret_masking),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = shared_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
