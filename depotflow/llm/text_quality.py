"""Reject repetitive or incompressible text by how well it compresses.

A text that zstandard shrinks far more than prose repeats itself; one it can hardly
shrink is random or encoded data.  What prose reaches depends on its length, so the
limits do too (``WHOLE_TEXT_LIMITS``).  A text longer than a fixed-size chunk is also
judged chunk by chunk, to its end, which finds long junk beside normal passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# bytes from which a row holds; lowest and highest ratio of compressed to plain bytes
WHOLE_TEXT_LIMITS = ((128, 0.42, 1.10), (512, 0.33, 0.85), (2048, 0.27, 0.75), (16384, 0.22, 0.72))
CHUNK_BYTES = 4096
CHUNK_LIMITS = (0.22, 0.75)
MOST_BAD_CHUNKS = 0.25  # share of a text's bytes in chunks that break their limits
LEVEL = 3

MIN_WORDS = 20
WINDOW_WORDS = 8
MOST_REPEATED_WORDS = 30  # percent of a text's words
SYMBOLS = re.compile(r"[#*$%&|<>]")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

STATS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "compression_ratio double, base_failed boolean, kept boolean"
)


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = (runs ^ (runs >> np.uint64(29))) * MULTIPLIER + hashes[i : i + n]
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.encode().split()]
    return len(lines) - len(set(lines))


def within_limits(ratio: float, size: int) -> bool:
    """Whether prose of ``size`` bytes reaches this ratio; any does in fewer than the least bytes."""
    for least, low, high in reversed(WHOLE_TEXT_LIMITS):
        if size >= least:
            return low <= ratio <= high
    return True


def compression_verdict(data: bytes, compress: zstandard.ZstdCompressor) -> tuple[float | None, bool]:
    """(ratio of the whole text, whether text and chunks are within their limits)."""
    if not data:
        return None, True
    ratio = len(compress.compress(data)) / len(data)
    if not within_limits(ratio, len(data)):
        return ratio, False
    if len(data) < CHUNK_BYTES:
        return ratio, True
    starts = range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)
    low, high = (limit * CHUNK_BYTES for limit in CHUNK_LIMITS)
    bad = CHUNK_BYTES * sum(not low <= len(compress.compress(data[i : i + CHUNK_BYTES])) <= high for i in starts)
    rest = data[len(starts) * CHUNK_BYTES :]
    if rest and not within_limits(len(compress.compress(rest)) / len(rest), len(rest)):
        bad += len(rest)
    return ratio, bad <= MOST_BAD_CHUNKS * len(data)


def text_stats(text: str | None, compress: zstandard.ZstdCompressor) -> tuple:
    """The ``STATS`` of one text; NULL counts as empty.  Words end at ASCII white space."""
    text = text or ""
    data = text.encode()
    words = data.split()
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MOST_REPEATED_WORDS * len(words)
    ratio, compresses = compression_verdict(data, compress)
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    return (
        len(words), len(text) - spaces, len(SYMBOLS.findall(text)), repeated_lines(text), repeated,
        ratio, failed, compresses and not failed,
    )


def quality(text: Column) -> Column:
    """A struct of the ``STATS`` of each text; ``kept`` is the verdict."""

    @F.pandas_udf(STATS)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(level=LEVEL)
        names = [field.split()[0] for field in STATS.split(", ")]
        for texts in batches:
            yield pd.DataFrame([text_stats(text, compress) for text in texts], columns=names)

    return judge(text)


def keep_good_text(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose ``text`` is kept, with all their columns.  Texts of
    fewer than ``MIN_WORDS`` words (NULL and empty ones too) are rejected."""
    return documents.where(quality(F.col("text"))["kept"])


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, compression ratio and verdict of every document."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    judged = documents.select("doc_id", quality(F.col("text")).alias("stats"))
    first = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *[f"stats.{name}" for name in first], "stats.compression_ratio")
