"""Language profiles: accuracy on held-out texts, and texts that have no language."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from streamkit.llm import queries
from streamkit.llm.language_id import UNDETERMINED, language_of, learn_profiles, text_vector


def test_held_out_documents_get_their_language(spark, tables):
    found = queries.document_languages(spark, tables("sf0.01"))
    docs = spark.read.parquet(tables("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    rows = found.join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_odd_texts(spark):
    rows = [(1, "the cat and the other cat", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "", "de"),
            (5, "12 34 !?", "fr"), (6, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = learn_profiles(docs, "doc_id")
    assert profiles.languages == ("de", "en")
    found = docs.select("doc_id", language_of(F.col("text"), profiles).alias("f")).select("doc_id", "f.*").collect()
    by_id = {r.doc_id: (r.lang, r.score) for r in found}
    assert by_id[1][0] == "en" and by_id[2][0] == "de"
    assert by_id[3] == by_id[4] == by_id[5] == (UNDETERMINED, 0.0)
    assert 0 <= by_id[6][1] <= 1


def test_no_training_rows_leave_everything_undetermined(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    profiles = learn_profiles(docs, "doc_id")
    assert profiles.languages == () and profiles.predict("some text") == (UNDETERMINED, 0.0)


def test_long_texts_are_read_whole():
    text = "un deux trois " * 200_000
    short = text_vector("un deux trois " * 50)
    assert float(text_vector(text) @ short) > 0.999
    assert float(text_vector("a" * (1 << 20) + text) @ text_vector("a" * (1 << 20))) < 0.999


def test_only_texts_in_unknown_scripts_are_dropped(spark, tables):
    """Texts respelled letter by letter are made up for the test; they share no letters with any known language."""
    docs = spark.read.parquet(tables("sf0.01") + "/documents.parquet").select("doc_id", "text", "lang") \
        .where(F.col("text").rlike(r"\p{L}"))
    plain = F.regexp_replace(F.lower("text"), "[^a-z ]", "")
    respelled = [docs.where(plain.rlike("[a-z]")).select(
        (-F.col("doc_id") * 4 - i - 1).alias("doc_id"),
        F.translate(plain, "abcdefghijklmnopqrstuvwxyz", "".join(chr(first + k % letters) for k in range(26))).alias("text"),
        F.lit(None).cast("string").alias("lang")) for i, (first, letters) in enumerate([(0x3B1, 24), (0x10D0, 26), (0x430, 26), (0xE01, 26)])]
    everything = docs
    for part in respelled:
        everything = everything.unionByName(part)
    kept = {r.doc_id for r in corpus_pipeline.identify_languages(spark, everything, "").select("doc_id").collect()}
    assert kept == {r.doc_id for r in docs.select("doc_id").collect()}


def test_very_short_texts_have_a_language(spark, tables):
    profiles = queries.learned_languages(spark.read.parquet(tables("sf0.1") + "/documents.parquet"))
    for text in ("A.", "Edrere.", "Die tz."):
        assert profiles.predict(text)[1] >= corpus_pipeline.MIN_LANGUAGE_SCORE
