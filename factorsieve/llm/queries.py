"""Queries that run each operator on the full tables in a data directory and report one row per input.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
Where an operator returns text, the report contains its digest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    lit,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from factorsieve.llm.decontamination import find_contamination
from factorsieve.llm.frames import read_table, utf8_bytes
from factorsieve.llm.inner_product_search import find_top_k_inner_products
from factorsieve.llm.main_text import extract_main_text
from factorsieve.llm.minhash import MinHasher
from factorsieve.llm.mixing import MixConfig, mix_sources, word_count
from factorsieve.llm.near_duplicates import find_near_duplicates
from factorsieve.llm.sharding import assign_shards, random_sort_key, stored_size
from factorsieve.llm.substring_dedup import remove_repeated_words
from factorsieve.llm.suffix_dedup import remove_repeated_bytes
from factorsieve.llm.toxicity import train_toxicity_model
from factorsieve.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from factorsieve.session import create_local_df

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
NUM_SHARDS = 16
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2, shards=NUM_SHARDS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule in ``URL_RULES``. Unmatched pages are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, with components floored to multiples of 1/64."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * 64
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantise)
    )
    return find_top_k_inner_products(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items match."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shuffled shards of roughly equal byte size."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        crc32(utf8_bytes("text")).alias("text_crc32"),
        random_sort_key().alias("key"),
        stored_size().alias("size"),
    )
    return assign_shards(documents, NUM_SHARDS, col("key"), col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed from each document by deduplicating 20-word sequences."""
    return remove_repeated_words(_read_documents(spark, data_dir), window=20).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document under ``MIX_CONFIG``."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        word_count().alias("size"),
        xxhash64("text").alias("fingerprint"),
    )
    mixed = mix_sources(
        documents, MIX_CONFIG, size=col("size"), identity=("doc_id", "fingerprint")
    )
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% ``held_out`` split."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = _read_documents(spark, data_dir)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(documents, threshold=0.3).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using Jaccard similarity >= 0.8 on word bigrams."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), MinHasher(shingle_words=2), similarity=0.8
    ).drop("text")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed from each document by dropping 50-byte substrings found in an earlier document."""
    return remove_repeated_bytes(_read_documents(spark, data_dir), window=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    ).drop("html")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
