"""The corpus operators applied to the whole tables of a base folder, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import load
from . import (clustering, decontamination, embeddings, hard_negatives, language_id, line_dedup, mixing, personal_data,
               secret_scan, sharding, simhash, token_files, warc)
from .common import word_count
from .spans import digest, listed, number_of

SHARDS = 24
END_ID = 2
TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _held_out() -> Column:
    """Documents that no model may learn from: one in five, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def learned_languages(docs: DataFrame) -> language_id.LanguageProfiles:
    """Language profiles learned from all labelled documents but the held-out ones."""
    return language_id.learn_profiles(docs.where(~_held_out()), "doc_id")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of each document, and whether it was held out from learning."""
    ship_package(spark)
    docs = load(spark, base, "documents")
    found = language_id.language_of(F.col("text"), learned_languages(docs))
    return docs.select("doc_id", _held_out().alias("held_out"), found.alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash and near-duplicate group of each document: three-word shingles, up to three bits."""
    ship_package(spark)
    found = simhash.near_duplicates(load(spark, base, "documents"), "doc_id", shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and where it begins."""
    return decontamination.benchmark_passages(load(spark, base, "documents"), load(spark, base, "benchmark"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Words that the standard mix takes of each document; source weights are 1, 2, 3, repeating."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
    return mixing.mix(sized, F.col("source_no") % 3 + 1)[0]


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Size of each document and its source, the source's target, and the words the mix takes."""
    return mixed_documents(load(spark, base, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in each document: counts and checksum of the fixed patterns, and all spans."""
    ship_package(spark)
    found = load(spark, base, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    fixed = F.filter("found", lambda s: s["base"])
    return found.select("doc_id", *[number_of(fixed, k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        digest(fixed).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Pages written to web archives and read back: payload size and digest, and record type."""
    ship_package(spark)
    records = warc.read_archives(warc.write_archives(load(spark, base, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document: counts and checksum of the fixed kinds, and all spans."""
    ship_package(spark)
    found = personal_data.keep_proposals(load(spark, base, "documents"), "doc_id")
    spans = personal_data.personal_spans(F.col("found"), personal_data.train_classifier(found))
    fixed = F.filter("found", lambda s: s["base"])
    return found.select("doc_id", *[number_of(fixed, k).alias(f"n_{k}") for k in personal_data.BASE_KINDS],
                        digest(fixed).alias("base_sha256"), listed(spans).alias("spans"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of each document after a reproducible shuffle; shard counts differ by at most one."""
    ship_package(spark)
    body = F.coalesce("text", F.lit("")).cast("binary")
    rows = load(spark, base, "documents").select(
        "doc_id", (F.octet_length(body) + 8).cast("bigint").alias("size"), F.crc32(body).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(rows, ["doc_id", "text_crc32", "size"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Documents encoded into token files and read back: place, length and checksum of their ids."""
    ship_package(spark)
    return token_index(load(spark, base, "documents"))


def token_index(docs: DataFrame) -> DataFrame:
    files, dictionary = token_files.write_token_files(docs, tokenizer_path(), END_ID)
    return token_files.read_token_files(files, dictionary).withColumnRenamed("key", "doc_id")


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and component of each embedding at a cosine of 0.9 or more."""
    ship_package(spark)
    return embeddings.similar_vectors(load(spark, base, "embeddings"))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of each document, how many of them an earlier document holds too, and a checksum of the rest."""
    found = line_dedup.without_repeated_lines(load(spark, base, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def clustered_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of each embedding among 16, its distance, and its cluster's inertia and centroid."""
    ship_package(spark)
    found, centroids = clustering.cluster_vectors(load(spark, base, "embeddings"))
    return found.join(F.broadcast(clustering.cluster_sizes(found, centroids)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def mined_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; labels of every seventh one are moved on by one."""
    ship_package(spark)
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = load(spark, base, "embeddings").withColumn("label", moved)
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)
