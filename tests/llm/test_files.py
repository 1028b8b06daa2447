"""Archives, token files and shards: exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import weakref
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from streamkit.llm import queries, sharding, token_files, warc
from streamkit.llm.files import open_store


def digest(payload: str) -> str:
    return base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()


def test_pages_come_back_from_archives(spark, tables):
    for name in ("sf0.01", "odd"):
        pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{tables(name)}/pages.parquet").collect()}
        largest = {}
        for i, html in pages.items():
            largest[html] = max(i, largest.get(html, i))
        rows = queries.archived_pages(spark, tables(name)).collect()
        assert len(rows) == len(pages)
        for r in rows:
            html = pages[r.page_id]
            stored = largest[html] == r.page_id
            assert tuple(r) == (r.page_id, len(html.encode()), digest(html), "response" if stored else "revisit",
                                None if stored else largest[html])


def test_records_inside_payloads_are_not_read(spark):
    # Payloads made up to hold whole records; random letters keep them from being compressed away.
    rng = np.random.default_rng(1)
    inner = warc.record(99, "http://inner.example", b"inner", None, "X").decode("latin-1")
    noise = ["".join(map(chr, rng.integers(33, 126, 3000))) for _ in range(60)]
    rows = [(i, f"http://a.example/{i}\r\nX: y", n + inner) for i, n in enumerate(noise)] + [(None, None, None), (7, "again", "")]
    files = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1))
    path, size = files.first()
    # A stored (uncompressed) member shows the record within it to whoever looks for its first bytes.
    store, plain = open_store(path)
    with store.open_input_file(plain) as f:
        whole = f.read()
    body = b"WARC/1.1\r\nWARC-Type: response\r\nX-Page-ID: 1000\r\nContent-Length: %d\r\n\r\n" % len(
        real := warc.record(98, None, b"hidden", None, "X"))
    packer = zlib.compressobj(0, zlib.DEFLATED, 31)
    with store.open_output_stream(plain, compression=None) as f:
        f.write(whole + packer.compress(body + real + b"\r\n\r\n") + packer.flush())
        size = f.tell()
    files = spark.createDataFrame([(path, size)], "path string, bytes long")
    for range_bytes in (1 << 12, 1 << 23):
        candidates = warc.candidate_records(files, range_bytes).count()
        found = warc.read_archives(files, range_bytes).collect()
        assert candidates == len(found) + 1
        assert Counter(r.page_id for r in found) == Counter([*range(60), None, 7, 1000])


def test_no_pages_give_no_archives(spark):
    files = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))
    assert files.count() == 0 and warc.read_archives(files).count() == 0


def test_tokens_of_whole_documents(spark, tables):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    docs = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(tables("odd") + "/documents.parquet").collect())
    got = {r.doc_id: tuple(r)[1:] for r in queries.document_tokens(spark, tables("odd")).collect()}
    start = 0
    assert len(got) == len(docs)
    for doc_id, text in docs:
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)


def test_words_encode_as_whole_texts_do():
    from tokenizers import Tokenizer

    encoder, tokenizer = token_files.TokenEncoder(queries.tokenizer_path()), Tokenizer.from_file(queries.tokenizer_path())
    for text in ("It's  DON'T\x0b\x0c\x1c\x1f\x85 x y", "é ́a ΑΣ ΑΣ. ß İ", "<|endoftext|> a<|startoftext|>b < |endoftext|>",
                 "​ ﻿ 12 345 ½ \U0001f600\U0001f600 日本 語", "", " \n",
                 "a\x00b c", "\x00", "\x00 \x00 word"):
        ids = np.frombuffer(encoder.encode(text, 2), dtype=encoder.dtype).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [2]


def test_single_documents_and_dictionaries(spark):
    rows = [(3, "three"), (None, "none"), (1, None), (1, "one one"), (2, "word " * 30_000)]
    files, dictionary = token_files.write_token_files(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), queries.tokenizer_path(), 2)
    read = token_files.read_token_files(files, dictionary).collect()
    assert [r.key for r in sorted(read, key=lambda r: r.start)] == [None, 1, 1, 2, 3]
    path, = [p for p, in files.select("path").collect() if 2 in token_files.TokenFile(p, dictionary).keys]
    file = token_files.TokenFile(path, dictionary)
    assert len(file.ids(file.keys.index(2))) == 30_001
    with pytest.raises(ValueError, match="another dictionary"):
        token_files.TokenFile(path, dictionary + b"x")
    empty = token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), queries.tokenizer_path(), 2)
    assert token_files.read_token_files(*empty).count() == 0


def test_full_files_are_followed_by_new_ones(tmp_path):
    documents = [(None if i == 0 else i, bytes([i, 0]) * (i % 3)) for i in range(20)]
    files = list(token_files.write_files(f"file:{tmp_path}", iter(documents), b"x" * 64, 2, file_bytes=100))
    assert len(files) > 2
    read = [token_files.TokenFile(path, b"x" * 64) for path, _, _ in files]
    assert [(k, f.ids(i).tobytes()) for f in read for i, k in enumerate(f.keys)] == documents
    assert [(n, ids) for _, n, ids in files] == [(len(f), f.index[:, 2].sum()) for f in read]


def test_readers_forget_the_words_of_writers(tmp_path):
    encoder = token_files._encoder(queries.tokenizer_path())
    ids, words = encoder.encode("three short words", 2), weakref.ref(encoder)
    del encoder
    (path, _, n), = token_files.write_files(f"file:{tmp_path}", iter([(7, ids)]), b"x" * 64, 2)
    batch, = token_files.read_batches(iter([pa.RecordBatch.from_pydict({"path": [path], "begin": [5]})]), b"x" * 64)
    assert batch.select(["key", "start", "n_tokens"]).to_pylist() == [{"key": 7, "start": 5, "n_tokens": n}]
    assert words() is None


@pytest.mark.parametrize("size", [1, 2, 3, 24, 1000, 4097])
def test_permutation_is_one_to_one_and_invertible(size):
    shuffle = sharding.Permutation(size, seed=5)
    places = shuffle.position(np.arange(size))
    assert sorted(places.tolist()) == list(range(size))
    assert shuffle.row(places).tolist() == list(range(size))


def test_shards_of_whole_documents(spark, tables):
    rows = queries.document_shards(spark, tables("odd")).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(tables("odd") + "/documents.parquet").collect()}
    counts = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in counts.items() for i in range(n)}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id])) for r in rows)
    order = sorted(texts)
    shuffle = sharding.Permutation(len(order))
    assert all(order[shuffle.row([r.slot * 24 + r.shard])[0]] == r.doc_id for r in rows[:50])


def test_written_shards_and_empty_tables(spark, tmp_path):
    rows = spark.createDataFrame([(i % 7, "x") for i in range(50)] + [(None, None)], "id long, v string")
    sharding.write_shards(sharding.shuffle_into_shards(rows, ["id"], 4), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == 51 and sorted(os.listdir(tmp_path / "shards"))[-4:] == [f"shard={i}" for i in range(4)]
    assert sharding.shuffle_into_shards(rows.limit(0), ["id"], 4).count() == 0
