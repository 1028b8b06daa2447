"""Token files: each document's ids compressed on their own, with a shared dictionary.

File layout (numbers little-endian)::

    8 bytes   magic "TOKDICT1"
    32 bytes  SHA-256 of the zstandard dictionary the file was written with
    frames    one zstandard frame per document, holding its ids as unsigned 16- or 32-bit
    index     per document: key, 1 if it has a key, offset, frame bytes and number of ids
              (5 signed 64-bit numbers each)
    24 bytes  start of the index, number of documents, bytes per id

A short document compresses well because the dictionary holds common id runs, and reading
one document takes its index entry and one small frame.
"""

from __future__ import annotations

import gc
import hashlib
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .common import keep
from .files import NewFile, new_folder, open_store

MAGIC = b"TOKDICT1"
LEVEL = 3
DICTIONARY_BYTES = 112_640
# Documents, and bytes of each, that the dictionary is trained on at most (about).
DICTIONARY_SAMPLE = 2000
DICTIONARY_SAMPLE_BYTES = 16_384
# A task begins a new file once one has this many bytes.
FILE_BYTES = 256 << 20
# Words, and pieces of words, remembered in each of two generations.
_REMEMBERED = 550_000
# Words of ASCII and Latin letters, and the pieces that common tokenizers cut them into once
# they are in lower case: letters, single digits, runs of other characters, English endings.
_LATIN = re.compile(r"[!-~À-ÖØ-öø-įı-ſ]*")
_PIECES = re.compile(r"'(?:[stmd]|re|ve|ll)|[a-zß-öø-ſ]+|[0-9]|[^a-zß-öø-ſ0-9]+")
_PROBE = "It's THEY'LL we've 'S ''s can't--won't 2024x10 a.b, (c) \"d\"! ÀÉÎÕÜ àéîõü Ÿſß Łódź x'y 'tis"


class Remembered(dict):
    """Values of a function by argument.  When full, it keeps the last generation and starts anew."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function, self.older = function, {}

    def __missing__(self, key):
        if len(self) >= _REMEMBERED:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        self[key] = value
        return value


class TokenEncoder:
    """Encodes texts with a tokenizer file, remembering the ids of each word and of its pieces.

    For tokenizers that drop white space, so that the ids of a text are those of its
    words one after another; ``tests`` compare it with encoding whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        reserved = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.find_reserved = re.compile("|".join(reserved) or "(?!)").search
        self.words, self.pieces = Remembered(self.encode_word), Remembered(self.encode_piece)
        # Latin words are cut here if that gives the same ids, and by the tokenizer's own rules if not.
        self.cuts_latin = True
        whole = self.pack(*self.tokenizer.encode(_PROBE, add_special_tokens=False).ids)
        if b"".join(map(self.encode_word, _PROBE.encode().split())) != whole:
            self.cuts_latin = False
            self.pieces.clear()

    def pack(self, *ids: int) -> bytes:
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def encode_piece(self, piece: str) -> bytes:
        """Serialized ids of one piece of a normalised word."""
        split = self.tokenizer.pre_tokenizer
        if split and not (self.cuts_latin and piece.isascii() and piece.isprintable()):
            return self.pack(*[t.id for p, _ in split.pre_tokenize_str(piece) for t in self.tokenizer.model.tokenize(p)])
        return self.pack(*[t.id for t in self.tokenizer.model.tokenize(piece)])

    def encode_word(self, word: bytes) -> bytes:
        """Serialized ids of a word.  Many words share their pieces, so only new pieces are encoded."""
        text = word.decode()
        if self.find_reserved(text):
            return self.pack(*self.tokenizer.encode(text, add_special_tokens=False).ids)
        if self.cuts_latin and _LATIN.fullmatch(text):
            return b"".join(map(self.pieces.__getitem__, _PIECES.findall(text.lower())))
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        split = self.tokenizer.pre_tokenizer
        spans = [s for _, s in split.pre_tokenize_str(normal)] if split else [(0, len(normal))]
        return b"".join([self.pieces[normal[begin:end]] for begin, end in spans])

    def encode(self, text: str | None, end_id: int) -> bytes:
        """Serialized ids of the whole text (null counts as empty), then ``end_id``."""
        return b"".join(map(self.words.__getitem__, (text or "").encode("utf-8", "replace").split())) + self.pack(end_id)


@lru_cache(maxsize=2)
def _encoder(path: str) -> TokenEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenEncoder(path)


def forget_encoders() -> None:
    """Free the words that this process remembers, some hundred MB after many documents."""
    _encoder.cache_clear()
    gc.collect()  # encoders refer to themselves


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of common id runs; with too few samples to train on, their own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_files(folder: str, documents: Iterator[tuple[int | None, bytes]], dictionary: bytes, id_bytes: int,
                file_bytes: int = FILE_BYTES) -> Iterator[tuple[str, int, int]]:
    """Write pairs of key and serialized ids in order; yields each file's path, documents and ids.

    A file ends with the document that takes it over ``file_bytes``.
    """
    packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
    for first in documents:
        index = []
        with NewFile(folder, ".tok") as out:
            out.write(MAGIC + hashlib.sha256(dictionary).digest())
            for key, ids in chain([first], documents):
                frame = packer.compress(ids)
                index.append((key or 0, key is not None, out.write(frame), len(frame), len(ids) // id_bytes))
                if out.size >= file_bytes:
                    break
            begin = out.write(np.array(index, dtype="<i8").tobytes())
            out.write(struct.pack("<QQQ", begin, len(index), id_bytes))
        yield out.path, len(index), sum(i[-1] for i in index)


class TokenFile:
    """Reads documents of one token file by their number in it."""

    def __init__(self, path: str, dictionary: bytes):
        store, plain = open_store(path)
        self._file = store.open_input_file(plain)
        head = self._file.read_at(40, 0)
        if head[:8] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        if head[8:] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} was written with another dictionary")
        size = self._file.size()
        begin, count, id_bytes = struct.unpack("<QQQ", self._file.read_at(24, size - 24))
        self.dtype = np.dtype(f"<u{id_bytes}")
        index = np.frombuffer(self._file.read_at(40 * count, begin), dtype="<i8").reshape(count, 5)
        self.keys = [int(key) if known else None for key, known in index[:, :2]]
        self.index = index[:, 2:]
        self._unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def __len__(self) -> int:
        return len(self.index)

    def ids(self, number: int) -> np.ndarray:
        """Token ids of one document, the end id included."""
        offset, size, count = map(int, self.index[number])
        raw = self._unpacker.decompress(self._file.read_at(size, offset), max_output_size=count * self.dtype.itemsize)
        return np.frombuffer(raw, dtype=self.dtype)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> tuple[DataFrame, bytes]:
    """Encode every document and write token files in ascending order of ``key``.

    Returns the list of files (``task`` and ``part``, which give their order, ``path``,
    ``documents`` and ``tokens``) and the dictionary, which is also stored beside them as
    ``dictionary.zdict``.  A null text is empty and gives the end id alone; null keys come
    first; rows with equal keys follow each other.  No rows give no files.
    """
    spark = docs.sparkSession
    folder = new_folder(scratch_path(spark, "token-files"))
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.where(chance < DICTIONARY_SAMPLE / max(1, rows.count()))

    def encode_sample(batches):
        for batch in batches:
            ids = [_encoder(tokenizer).encode(t, end_id)[:DICTIONARY_SAMPLE_BYTES] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], names=["ids"])

    dictionary = train_dictionary(sorted(r[0] for r in sample.mapInArrow(encode_sample, "ids binary").collect()))
    store, plain = open_store(f"{folder}/dictionary.zdict")
    with store.open_output_stream(plain, compression=None) as out:
        out.write(dictionary)
    shared = spark.sparkContext.broadcast(dictionary)

    def write(batches):
        encoder = _encoder(tokenizer)
        documents = ((key.as_py(), encoder.encode(t.as_py(), end_id)) for batch in batches for key, t in zip(*batch.columns))
        for part, (path, count, tokens) in enumerate(write_files(folder, documents, shared.value, encoder.dtype.itemsize)):
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "documents": count, "tokens": tokens}],
                                             pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()),
                                                        ("tokens", pa.int64())]))

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = (rows.repartitionByRange(tasks, "key").sortWithinPartitions("key")
               .mapInArrow(write, "part int, path string, documents bigint, tokens bigint")
               .withColumn("task", F.spark_partition_id()))
    return keep(written, "token-file-list"), dictionary


def read_token_files(files: DataFrame, dictionary: bytes) -> DataFrame:
    """Read every document back: ``key``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before this one over all files; the
    checksum covers the ids as little-endian unsigned 32-bit numbers.
    """
    spark = files.sparkSession
    shared = spark.sparkContext.broadcast(dictionary)
    # One row per file: small enough to number in one place.
    before, starts = 0, []
    for r in files.orderBy("task", "part").select("path", "tokens").collect():
        starts.append((r[0], before))
        before += r[1]
    placed = spark.createDataFrame(starts, "path string, begin bigint")

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (placed.repartition(tasks, "path")
            .mapInArrow(lambda batches: read_batches(batches, shared.value), "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def read_batches(batches: Iterator[pa.RecordBatch], dictionary: bytes) -> Iterator[pa.RecordBatch]:
    """The documents of token files, given as batches of paths and the number of ids before each file."""
    # All files are written by now.  Workers live on, and what they remember would narrow the memory of other jobs.
    forget_encoders()
    for batch in batches:
        for path, begin in zip(*(column.to_pylist() for column in batch.columns)):
            file = TokenFile(path, dictionary)
            counts = file.index[:, 2]
            sums = [crc32(file.ids(i).astype("<u4").tobytes()) for i in range(len(file))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(file.keys, pa.int64()), pa.array(begin + np.cumsum(counts) - counts), pa.array(counts),
                 pa.array(sums, pa.int64())], names=["key", "start", "n_tokens", "ids_crc32"])
