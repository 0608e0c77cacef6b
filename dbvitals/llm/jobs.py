"""Ready-to-run corpus jobs: (spark, folder of Parquet tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.llm import (fill_in_middle, minhash, mixing, nearest, packing, pii, quality_rules, repeats, simhash,
                          token_files, warc)
from dbvitals.llm.common import read_corpus
from dbvitals.session import fresh_path


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group that near duplicates form."""
    return simhash.near_duplicates(read_corpus(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text counts and whether base rules and learned rules keep it."""
    docs = read_corpus(spark, root, "documents")
    rules = quality_rules.learn_rules(docs, read_corpus(spark, root, "labels"))
    return quality_rules.judged(docs.select("doc_id", "text"), rules).select(
        "doc_id", "_stats.n_words", "_stats.word_chars", "_stats.n_symbols", "_stats.n_dup_lines",
        "_stats.n_repeat_words", F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and positions of personal data."""
    found = pii.with_personal_data(read_corpus(spark, root, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("_base", pii.of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.span_text("_base"), 256).alias("base_sha256"),
                        pii.span_text("_spans").alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of every document."""
    return mixing.taken(read_corpus(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    return packing.packed(read_corpus(spark, root, "documents"), default_tokenizer(), with_ids=False)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record in freshly written archives says."""
    index = warc.write_archives(read_corpus(spark, root, "pages"), fresh_path(spark, "archives"))
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's token ids lie in freshly written files, with their number and checksum."""
    index = token_files.write_token_files(read_corpus(spark, root, "documents"), default_tokenizer(),
                                          fresh_path(spark, "token-ids"))
    return token_files.read_token_files(index).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest.nearest(read_corpus(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 200-byte passages that occur more than once in the corpus."""
    return repeats.without_repeats(read_corpus(spark, root, "documents"), repeats.BYTES_200).select(
        "doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the windows of 13 words that a document with a smaller id has."""
    return repeats.without_repeats(read_corpus(spark, root, "documents"), repeats.WORDS_13).select(
        "doc_id", F.col("n").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def middle_last(spark: SparkSession, root: str) -> DataFrame:
    """Every document's form for fill-in-the-middle training, with checksums of it and of the text rebuilt from it."""
    return fill_in_middle.fill_in_middle(read_corpus(spark, root, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of documents that share at least 85% of their word shingles."""
    return minhash.near_duplicates(read_corpus(spark, root, "documents"))


def default_tokenizer() -> str:
    """The word-level BPE file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
