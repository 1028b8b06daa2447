"""The corpus pipeline: every stage on odd rows, and all stages one after another."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

# Columns that clash with names the stages use themselves, beside those of a document.
SCHEMA = "doc_id long, text string, lang string, source string, key int, row int, hash int"
PASSAGE = " ".join(f"question{i}" for i in range(30))
ENGLISH = "the committee said that it would meet again in the morning and that all of them were there "
GERMAN = "die katze und der hund gehen mit dem kind in den wald und sie sehen einen vogel auf dem baum "


def rows():
    texts = [ENGLISH + f"number {w}" for w in "one two three four five six seven eight nine ten".split()]
    found = [(i, f"{w} " * 3 + t, "en", "web" if i % 3 else "books") for i, (t, w) in enumerate(zip(texts, map(str.split, texts)))
             for w in [t.split()[-1]]]
    found += [(20 + i, GERMAN + " ".join([w] * 6), "de", None) for i, w in enumerate("eins zwei drei vier acht neun".split())]
    found += [(40, None, "en", "web"), (41, "", None, "web"), (None, ENGLISH + "without an id at all", None, "web"),
              (42, ENGLISH + PASSAGE, "en", "books"), (43, ENGLISH * 3000, "en", "web"),
              (44, GERMAN * 2 + "noch einmal", "de", "web"), (44, GERMAN * 2 + "noch einmal", "de", "web"), (45, GERMAN * 2 + "noch einmal", "de", "web")]
    return [(*r, 1, 2, 3) for r in found]


@pytest.fixture
def base(spark, tmp_path):
    spark.createDataFrame(rows(), SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def ids(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=lambda s: s.__name__)
def test_each_stage_takes_odd_rows(spark, base, stage):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    before, got = ids(docs), stage(spark, docs, base)
    after = ids(got)
    if stage is corpus_pipeline.write_tokens:
        assert after == before and got.where("n_tokens = 1").count() == 2
    else:
        assert got.columns == docs.columns and set(after) <= set(before)
        assert {tuple(r) for r in got.collect()} <= set(rows())
    dropped = set(before) - set(after)
    expected = {corpus_pipeline.identify_languages: {40, 41}, corpus_pipeline.remove_near_duplicates: {41, 45},
                corpus_pipeline.remove_benchmark_passages: {42}, corpus_pipeline.write_tokens: set()}
    assert dropped == expected.get(stage, dropped)
    if stage is corpus_pipeline.remove_near_duplicates:
        assert after[44] == 1
    assert stage(spark, docs.limit(0), base).count() == 0


def test_all_stages(spark, base):
    got = corpus_pipeline.run(spark, base)
    assert {40, 41, 42, 45}.isdisjoint(ids(got)) and got.count() > 10
    files = sorted((r.start, r.n_tokens) for r in got.collect())
    assert all(a + n == b for (a, n), (b, _) in zip(files, files[1:])) and files[0][0] == 0
