"""Sources: text files with awkward content, broker offsets and option mapping."""

from __future__ import annotations

import json
import os
import tempfile

from streamkit.sources.broker import from_offsets, kafka_read_options, records_of
from streamkit.sources.text_files import read_line_files, read_lines, read_numbered_lines


def _write(folder: str, rel: str, data: bytes) -> None:
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_text_files_keep_every_line_byte_for_byte(spark):
    # Made-up file contents with awkward whitespace, invented for this test.
    root = tempfile.mkdtemp(prefix="streamkit-lines-")
    _write(root, "a/one.txt", "x\r y\n\n  \tz  \n数据 δ\n\n".encode("utf-8"))
    _write(root, "b/two.txt", b"no final newline")
    _write(root, "b/empty.txt", b"")
    got = sorted((r.file_path, r.line_no, r.line) for r in read_line_files(spark, root, strip_prefix=root).collect())
    assert got == [("/a/one.txt", 1, "x\r y"), ("/a/one.txt", 2, ""), ("/a/one.txt", 3, "  \tz  "),
                   ("/a/one.txt", 4, "数据 δ"), ("/a/one.txt", 5, ""), ("/b/two.txt", 1, "no final newline")]
    assert sorted(r.line for r in read_lines(spark, root).collect()) == sorted(x[2] for x in got)
    for chunk in (1, 3, 8, 1 << 20):
        ranged = read_numbered_lines(spark, root, strip_prefix=root, chunk_bytes=chunk).collect()
        assert sorted((r.file_path, r.line_no, r.line) for r in ranged) == got


def test_offsets_select_records(spark):
    rows = [("t", p, o, None, f"v{p}-{o}", None) for p in (0, 1) for o in range(5)] + [("t", 0, 3, None, "v0-3", None)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, msg_key string, "
                                     "value string, broker_ts timestamp")
    assert from_offsets(df, "t", "earliest").count() == 10
    assert from_offsets(df, "t", "latest").count() == 0
    got = sorted((r.kafka_partition, r.kafka_offset) for r in from_offsets(df, "t", {0: 3}).collect())
    assert got == [(0, 3), (0, 4)]
    assert records_of(df, ["t"]).count() == 10


def test_kafka_option_mapping():
    opts = kafka_read_options("h:9092", ["a", "b"], {0: 5, 2: 7})
    assert opts["subscribe"] == "a,b" and opts["kafka.bootstrap.servers"] == "h:9092"
    assert json.loads(opts["startingOffsets"]) == {"a": {"0": 5, "2": 7}, "b": {"0": 5, "2": 7}}
    assert kafka_read_options("h:9092", ["a"])["startingOffsets"] == "earliest"
