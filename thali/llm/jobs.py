"""One function per job over a folder of Parquet tables: ``(spark, folder) -> DataFrame``.

``documents`` holds ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``;
``labels`` marks some of them as of good ``quality`` and as ``toxic``. Tokenizer
files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.llm import (
    benchmark_leaks, filter_audit, license_scan, line_quality, packing, secret_scan, simhash, syncmers, token_counts,
    token_files, toxicity, vector_codes, word_encoding,
)
from thali.llm.shared import read_table, shared_folder
from thali.llm.tokens import tokenizer_file

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the documents that models may learn from; a fifth is held out to measure them."""
    return read_table(spark, folder, "labels").where(~toxicity.held_out())


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as binary token files and list, from those files, each document's place, size and checksum."""
    path = shared_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), path, tokenizer_file(BYTE_TOKENIZER), end_id=2)
    return (token_files.read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of three-word shingles differ in three bits or fewer."""
    return simhash.near_duplicate_groups(documents(spark, folder), shingle_words=3, max_bits=3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, and which were held out from training."""
    docs = documents(spark, folder)
    model = toxicity.train_toxicity(docs, training_labels(spark, folder))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return token_counts.section_token_counts(documents(spark, folder), tokenizer_file(BYTE_TOKENIZER))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document. A source stands for an owner, its texts in one language for a repository."""
    return secret_scan.secret_report(secret_scan.find_secrets(
        documents(spark, folder), repository=F.concat_ws("/", "source", "lang"), owner=F.col("source")))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.find_notices(documents(spark, folder))


def word_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of every document's ids and of the text decoded from them."""
    encoded = word_encoding.encode_and_decode(documents(spark, folder), tokenizer_file(WORD_TOKENIZER))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is worth keeping."""
    docs = documents(spark, folder)
    return line_quality.judge_quality(docs, line_quality.train_lines(docs, training_labels(spark, folder)))


def edit_robustness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return syncmers.fingerprint_with_edits(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training windows of 2048 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file(BYTE_TOKENIZER), end_id=1, capacity=2048)


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document holds a run of ten words of, and how many of its words are in such runs."""
    found = benchmark_leaks.find_leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.coalesce("longest.n_words", F.lit(0)).alias("longest_match"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes in every order they could run in, for each language."""
    return filter_audit.audit_filters(documents(spark, folder), read_table(spark, folder, "labels"))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """A sixteen-byte code for every vector, with its error."""
    return vector_codes.code_report(read_table(spark, folder, "embeddings"))
