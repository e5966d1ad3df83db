"""The corpus operators applied to a folder of tables, one query each.

Every function takes a session and the folder that holds the tables and reads the whole of them.
Vocabulary files are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadcraft.llm import (exact_dedup, harmonic_packing, packing, page_text, personal_data, piece_codec, simhash, token_store, toxicity,
                            url_filter, vector_links)
from squadcraft.session import new_run_dir

#: Texts with at least this probability count as toxic.
TOXIC_FROM = 0.3
#: Domain, beginning of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and its text's digest."""
    return exact_dedup.mark_copies(_read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_pages(_read(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page address allowed or blocked, by rule or path template."""
    rules = spark.createDataFrame(URL_RULES, "domain string, prefix string, verdict string")
    return url_filter.judge_urls(_read(spark, folder, "pages"), rules)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint of three-word shingles and its group of near duplicates."""
    return simhash.near_duplicates(_read(spark, folder, "documents"), shingle=3, most_bits=3)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into a binary token store and list what its files hold."""
    path = new_run_dir(spark, "token-store")
    token_store.write_token_store(_read(spark, folder, "documents"), path, _vocabulary("word_bpe_49k.json"), end_id=2)
    return token_store.read_token_store(spark, path).withColumnRenamed("key", "doc_id")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data found in every document."""
    docs = _read(spark, folder, "documents")
    return personal_data.find_personal_data(docs, personal_data.train_personal_data(docs))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"), end_id=0, room=2048)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labels; the rest is held out."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of near duplicates and its group."""
    return vector_links.link_vectors(_read(spark, folder, "embeddings"), least=0.9)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    return piece_codec.encoded_digests(_read(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"))


def freely_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's freely cut pieces and their places in nearly unpadded training sequences of 2048 tokens."""
    return harmonic_packing.pack_freely(_read(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), end_id=1, room=2048)
