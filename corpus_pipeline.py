"""The corpus pipeline: from raw documents to token files, in five stages.

1. language identification: documents in no known language go;
2. near-duplicate removal: one document of each group stays;
3. benchmark decontamination: documents that contain a benchmark item go;
4. source mixing: documents are repeated or left out so that sources reach their weights;
5. token files: what is left is encoded and written, and the files' index is returned.

Each stage takes ``(spark, docs, base)`` and returns a table; all but the last return the
columns of ``docs``.  Rows are told apart by id and text together, so missing or repeated
ids do no harm, and rows equal in both count as copies of one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm import queries
from streamkit.llm.common import keep, small
from streamkit.llm.decontamination import benchmark_passages
from streamkit.llm.language_id import UNDETERMINED, language_of
from streamkit.llm.simhash import near_duplicates
from streamkit.session import ship_package
from streamkit.sources.tables import load

# Cosine to the nearest language below which a text is taken for none.  Of 1,960 held-out
# texts the lowest, a single letter, reached 0.028 and all others 0.097 or more; 1,500 of
# them, spelled in eight scripts that no language uses, reached 0.022 at most.
MIN_LANGUAGE_SCORE = 0.024


def _keyed(docs: DataFrame) -> DataFrame:
    """``row`` with all columns of a document, and ``key`` and ``text`` beside it."""
    return docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key"), "text")


def identify_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents whose text is in one of the languages learned from the labelled ones."""
    ship_package(spark)
    found = language_of(F.col("text"), queries.learned_languages(docs))
    return docs.select(F.struct("*").alias("row"), found.alias("found")).where(
        (F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-duplicates."""
    ship_package(spark)
    keyed = _keyed(docs)
    groups = near_duplicates(keyed, "key", shingle_words=3, max_distance=3)
    first = keep(groups.where("key = component_id").groupBy("key").count(), "first-of-group")
    kept = keyed.join(small(first), "key")
    # Only rows equal in id and text can still be there twice.
    if first.where("count > 1").limit(1).count():
        kept = kept.where("count = 1").unionByName(kept.where("count > 1").dropDuplicates(["key"]))
    return kept.select("row.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    keyed = _keyed(docs)
    found = keep(benchmark_passages(keyed, load(spark, base, "benchmark"), "key").select("key").distinct(), "contaminated")
    return keyed.join(small(found), "key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources reach their target sizes."""
    taken = queries.mixed_documents(docs).groupBy(F.struct("doc_id", F.col("text_hash").alias("hash")).alias("key")) \
        .agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"))
    copies = keep(taken.select("key", F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("copies"))
                  .where("copies > 0"), "copies")
    return _keyed(docs).join(small(copies), "key").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode the documents into token files; returns each document's place and length."""
    ship_package(spark)
    return queries.token_index(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next begins."""
    docs = load(spark, base, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
