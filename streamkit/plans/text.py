"""Word-count jobs over lines of text files.

Tokens follow the classic space-split rule (``functions.tokenize``).  Totals are a
hash aggregate with map-side combining, so a very common word costs one row per
task in the shuffle.  The running count is a two-level scan over reading order
(file, then line range), so a very common word is still spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tokenize import clean_tokens as clean_tokens_expr
from ..functions.tokenize import split_words
from ..operators.scan import SPLIT_ABOVE_ROWS, Running, running_aggregate, split_needed
from ..session import ship_package
from ..sources.tables import load
from ..sources.text_files import read_lines, read_numbered_lines

# Lines per scan group of the running word count: bounds a common word's rows per group
# while keeping its carry table (one row per file block) small.
LINE_BUCKET = 1 << 14


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "text_lines", ["file_path", "line_no", "line"])


def word_totals(lines: DataFrame) -> DataFrame:
    """Occurrences of each word over all lines (column ``line``)."""
    words = lines.select(F.explode(split_words(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """Batch word count over every text file under ``folder``, read line by line."""
    return word_totals(read_lines(spark, folder))


def text_file_lines(spark: SparkSession, folder: str, strip_prefix: str = "") -> DataFrame:
    """Every file under ``folder`` as rows ``(file_path, line_no, line)``; large files are
    split into byte ranges read in parallel, with exact line numbers."""
    return read_numbered_lines(spark, folder, strip_prefix)


WORD_COUNT_BATCH_SQL = """
WITH t AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM text_lines)
SELECT w AS word, count(*) AS cnt FROM (SELECT unnest(toks) AS w FROM t) GROUP BY w
"""


def word_tokens(lines: DataFrame) -> DataFrame:
    """One row per token: file_path, line_no, pos (0-based) and word."""
    return lines.select("file_path", "line_no", F.posexplode(split_words(F.col("line"))).alias("pos", "word"))


def word_count_running(spark: SparkSession, base: str, line_bucket: int = LINE_BUCKET,
                       split_above: int | None = SPLIT_ABOVE_ROWS) -> DataFrame:
    """For every token, the number of equal tokens at or before it in reading order.

    Common words are split over (file, line block) groups when one word has more
    tokens than one task should scan.
    """
    toks = word_tokens(_lines(spark, base))
    order = [F.col("file_path"), F.col("line_no"), F.col("pos")]
    split = split_needed(toks.select("word"), ["word"], split_above)
    r = running_aggregate(toks, ["word"], order,
                          [F.col("file_path"), F.floor(F.col("line_no") / F.lit(line_bucket))] if split else [],
                          {"running_count": Running("count", F.lit(1))})
    return r.select("file_path", "line_no", "pos", "word", "running_count")


WORD_COUNT_RUNNING_SQL = """
WITH t AS (
  SELECT file_path, line_no,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM text_lines),
u AS (SELECT file_path, line_no, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word
      FROM t, range(1, len(toks) + 1) r(i))
SELECT file_path, line_no, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY file_path, line_no, pos ROWS UNBOUNDED PRECEDING) AS running_count
FROM u
"""


def clean_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Cleaning tokenizer: blank lines skipped, ends trimmed, empty tokens dropped."""
    lines = _lines(spark, base)
    return lines.select("file_path", "line_no", F.posexplode(clean_tokens_expr(F.col("line"))).alias("pos", "token"))


CLEAN_TOKENS_SQL = """
WITH t AS (
  SELECT file_path, line_no,
         list_filter(string_split(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), ' '),
                     lambda x: x <> '') AS toks
  FROM text_lines)
SELECT file_path, line_no, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token FROM t, range(1, len(toks) + 1) r(i)
"""


class WordPairs:
    """User row generator: one ``(word, 1)`` pair per token of each line.

    Vectorised over an Arrow batch of lines: split at U+0020, drop trailing empty
    tokens (a line of spaces only gives none, an empty line one empty word).
    """

    def eval(self, batch):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        line = batch.column("line")
        trimmed = pc.utf8_rtrim(line, characters=" ")
        toks = pc.split_pattern(trimmed, pattern=" ")
        blank = pc.and_(pc.equal(trimmed, ""), pc.not_equal(line, ""))
        parent = pc.list_parent_indices(toks)
        flat = pc.list_flatten(toks)
        offsets = toks.offsets.to_numpy(zero_copy_only=False)[:-1]
        parent_np = parent.to_numpy(zero_copy_only=False)
        pos = (np.arange(len(flat)) - offsets[parent_np]).astype(np.int32)
        keep = pc.invert(pc.take(blank, parent))
        out = pa.table({
            "file_path": pc.take(batch.column("file_path"), parent),
            "line_no": pc.take(batch.column("line_no"), parent),
            "pos": pa.array(pos, pa.int32()),
            "word": flat,
            "one": pa.array(np.ones(len(flat), dtype=np.int32), pa.int32()),
        })
        yield out.filter(keep)


WORD_PAIRS_TYPE = "file_path string, line_no bigint, pos int, word string, one int"


def udtf_word_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Each line through a user function that emits (word, 1) pairs: an Arrow-native UDTF
    that receives whole batches of lines, so no Python call is made per row."""
    ship_package(spark)
    pairs = F.arrow_udtf(WordPairs, returnType=WORD_PAIRS_TYPE)
    return pairs(_lines(spark, base).asTable())


UDTF_WORD_PAIRS_SQL = """
WITH t AS (
  SELECT file_path, line_no,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM text_lines)
SELECT file_path, line_no, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word, 1 AS one
FROM t, range(1, len(toks) + 1) r(i)
"""


def word_count_lines(spark: SparkSession, base: str) -> DataFrame:
    """Word totals over the landed line table (no file round trip)."""
    return word_totals(_lines(spark, base))


WORD_COUNT_LINES_SQL = WORD_COUNT_BATCH_SQL
