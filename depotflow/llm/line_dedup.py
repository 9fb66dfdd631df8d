"""Keep one copy of lines that repeat, exactly or nearly, anywhere in a collection.

Lines are sets of character shingles.  One hash per shingle, dealt into ``BANDS`` times
``ROWS`` bins of which the smallest is kept, is a MinHash signature; lines that agree in
all rows of a band are compared, each with the first one and with the one before it.
Pairs with a true Jaccard similarity of at least ``PERCENT`` percent are links, and a
distributed union-find joins links into groups, of which the first line stays.

Where a band brings together more lines than that compares, and they are not all in one
group yet, the lines are searched again by their rarest shingles.  That search misses no
pair of different groups, however many lines share a long passage.  Short sketches of the sets
rule out most of its pairs before their texts are compared.

At the least similarity one pair in six hundred is missed, at 0.9 none in a million.
Lines are told apart by a 64-bit hash of their normalised text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from depotflow.llm.components import connected_components, joined_components
from depotflow.llm.similarity_join import described, few_apart, pairs_between_groups, shared_by_variants
from depotflow.llm.sorted_arrays import distinct
from depotflow.llm.stored import stored, stored_ids, working_tables

MIN_CHARS = 24
SHINGLE_CHARS = 8
PERCENT = 80
BANDS, ROWS = 16, 5
SKETCH_BITS = 1024
BLOCK_LINES, BLOCK_CHARS = 4096, 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
EMPTY = np.uint64((1 << 45) - 1)


def characters(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all lines, and the number of the line that each belongs to."""
    chars = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    return chars, np.repeat(np.arange(len(lines), dtype=np.uint64), [len(line) for line in lines])


def shingle_hashes(chars: np.ndarray) -> np.ndarray:
    """A hash of each run of ``SHINGLE_CHARS`` (a power of 2) characters, from those of its halves."""
    hashes, half, factor = chars, 1, np.array([MULTIPLIER])
    while half < SHINGLE_CHARS:
        hashes = hashes[:-half] * factor + hashes[half:]
        half, factor = 2 * half, factor * factor
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MULTIPLIER
    return hashes ^ (hashes >> np.uint64(29))


def signatures(lines: list[str]) -> np.ndarray:
    """One row of ``BANDS * ROWS`` smallest hashes for each of at most ``BLOCK_LINES`` lines."""
    bins = BANDS * ROWS
    chars, owner = characters(lines)
    n = max(len(chars) - SHINGLE_CHARS + 1, 0)
    packed = shingle_hashes(chars)
    place = owner[:n] * np.uint64(bins) + ((packed >> np.uint64(45)) * np.uint64(bins) >> np.uint64(19))
    packed = (place << np.uint64(45) | packed & EMPTY)[owner[:n] == owner[len(owner) - n :]]
    packed.sort()
    place = packed >> np.uint64(45)
    first = np.flatnonzero(np.diff(place, prepend=np.uint64(1 << 20)))
    result = np.full(len(lines) * bins, EMPTY)
    result[place[first].astype(np.int64)] = packed[first] & EMPTY
    result = result.reshape(-1, bins)
    # an empty bin takes the value of another one, tried in the same order for every line
    filled = result != EMPTY
    row, column = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    tries = np.random.default_rng(bins)
    while len(row):
        source = tries.integers(0, bins, bins)[column]
        found = filled[row, source]
        result[row[found], column[found]] = result[row[found], source[found]]
        row, column = row[~found], column[~found]
    return result


def band_hashes(lines: list[str]) -> np.ndarray:
    rows = signatures(lines).reshape(-1, BANDS, ROWS)
    bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2]).copy()
    for i in range(ROWS):
        bands = (bands ^ (bands >> np.uint64(31)) ^ rows[:, :, i]) * MULTIPLIER
    return bands.view(np.int64)


def blocks(texts: list[str]) -> Iterator[slice]:
    """Consecutive slices of a list of texts, bounded in number and (but for one text) in length."""
    start = chars = 0
    for end, text in enumerate(texts):
        if end > start and (end - start == BLOCK_LINES or chars + len(text) > BLOCK_CHARS):
            yield slice(start, end)
            start, chars = end, 0
        chars += len(text)
    if texts:
        yield slice(start, len(texts))


def band_rows(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(band, key) for each band of each line (key, line).  Equal lines of a batch give one set of
    rows, so that a very common line does not fill its bands."""
    for batch in batches:
        batch = batch.drop_duplicates("key")
        texts = batch["line"].tolist()
        hashes = [band_hashes(texts[part]).ravel() for part in blocks(texts)]
        yield pd.DataFrame({
            "band": np.concatenate([*hashes, np.zeros(0, np.int64)]),
            "key": np.repeat(batch["key"].to_numpy(np.int64), BANDS),
        })


def shingle_sets(lines: list[str]) -> np.ndarray:
    """The distinct shingles of all lines as sorted numbers: the line's number, then 52 bits of hash."""
    chars, owner = characters(lines)
    if len(chars) < SHINGLE_CHARS:
        return np.zeros(0, np.uint64)
    hashes = shingle_hashes(chars)
    whole = owner[: len(hashes)] == owner[SHINGLE_CHARS - 1 :]
    return distinct((owner[: len(hashes)] << np.uint64(52) | hashes >> np.uint64(12))[whole])


def jaccard(a: list[str], b: list[str]) -> np.ndarray:
    """Similarity of the sets of character shingles of each pair of at most ``BLOCK_LINES`` lines."""
    sets = [shingle_sets(lines) for lines in (a, b)]
    both = np.sort(np.concatenate(sets))
    common = both[1:][both[1:] == both[:-1]]
    size_a, size_b, shared = (np.bincount((x >> np.uint64(52)).astype(np.int64), minlength=len(a)) for x in (*sets, common))
    return shared / np.maximum(size_a + size_b - shared, 1)


def line_shingles(line: str | None) -> np.ndarray:
    """Sorted distinct hashes of the shingles of one line."""
    chars, _ = characters([line or ""])
    return distinct(shingle_hashes(chars)) if len(chars) >= SHINGLE_CHARS else np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether each of ``SKETCH_BITS`` bins has an odd number of the shingles, as bits of 64-bit numbers.

    A shingle that only one of two sets has changes one bit, so sketches never differ in more
    bits than the sets in shingles."""
    bins = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((bins & 1).astype(bool)).view(np.int64)


def sketched(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(key, size, sketch) of the set of shingles of each line (key, line)."""
    for batch in batches:
        sets = [line_shingles(line) for line in batch["line"]]
        yield pd.DataFrame({"key": batch["key"], "size": list(map(len, sets)), "sketch": list(map(sketch, sets))})


@F.pandas_udf(DoubleType())
def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    first, second = a.tolist(), b.tolist()
    values = [jaccard(first[part], second[part]) for part in blocks(first)]
    return pd.Series(np.concatenate([*values, np.zeros(0)]))


def filled_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line_no, key, line) of the lines that are not empty, in lower case and without
    outer spaces; ``key`` is a hash of the line."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.select("doc_id", "line_no", F.lower(F.trim("line")).alias("line"))
    return lines.where("line != ''").select("doc_id", "line_no", F.xxhash64("line").alias("key"), "line")


def is_long() -> Column:
    return F.char_length("line") >= MIN_CHARS


def line_groups(lines: DataFrame) -> DataFrame:
    """(key, component) of the lines that are similar to another, directly or through others."""
    with working_tables() as keep:
        banded = lines.select("key", "line").mapInPandas(band_rows, "band long, key long")
        bucket = Window.partitionBy("band").orderBy("key")
        near = banded.select(
            "key", "band", F.row_number().over(bucket).alias("place"),
            F.first("key").over(bucket).alias("first"), F.lag("key").over(bucket).alias("before"),
        )
        met = near.select("band", "place", "key", F.explode(F.array("first", "before")).alias("other")).where("key != other")
        # in a band of three lines all pairs are compared, so only larger ones are needed again
        met = keep(met.withColumn("band", F.when(F.col("place") > 2, F.col("band"))))
        candidates = keep(met.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct())
        texts = keep(texts_of(lines, candidates.select(F.explode(F.array("a", "b")).alias("key"))))
        links = keep(similar_lines(candidates, texts))

        groups = connected_components(links).toDF("key", "component")
        crowded = met.where("band is not null").select("band", "place", F.explode(F.array("key", "other")).alias("key"))
        crowded = crowded.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
        mixed = crowded.groupBy("band").agg(
            F.max("place").alias("lines"), F.min("component").alias("low"), F.max("component").alias("high")
        )
        mixed = mixed.where("lines > 3 and low != high").select("band")
        unsettled = crowded.join(mixed, "band", "left_semi").select("key")
        again = keep(texts_of(texts, unsettled))
        named = again.toDF("doc_id", "text")
        nodes = described(named, line_shingles, PERCENT, shared_by_variants(named, line_shingles))
        met = keep(nodes.select(F.posexplode("first_a").alias("at", "shingle"), "doc_id", "n_shingles"))
        pairs = keep(pairs_between_groups(met, groups.toDF("doc_id", "component"), PERCENT))
        sketches = keep(again.mapInPandas(sketched, "key long, size long, sketch array<long>"))
        links = similar_lines(keep(not_ruled_out(pairs, sketches)), again)
        return stored(joined_components(groups.toDF("node", "component"), links).toDF("key", "component"))


def not_ruled_out(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) of lines that can be similar by their ``sketches`` (key, size, sketch)."""
    both = pairs.join(sketches.toDF("a", "size_a", "of_a"), "a").join(sketches.toDF("b", "size_b", "of_b"), "b")
    apart = sum(F.bit_count(F.get("of_a", F.lit(i)).bitwiseXOR(F.get("of_b", F.lit(i)))) for i in range(SKETCH_BITS // 64))
    return both.where(few_apart(apart, F.col("size_a") + F.col("size_b"), PERCENT)).select("a", "b")


def similar_lines(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of keys whose ``texts`` (key, line) are similar."""
    pairs = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    return pairs.where(similarity("line_a", "line_b") >= PERCENT / 100).select("a", "b")


def texts_of(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, line) once for each of ``keys``."""
    return lines.select("key", "line").join(stored_ids(keys), "key", "left_semi").groupBy("key").agg(F.min("line").alias("line"))


def repeats(documents: DataFrame) -> DataFrame:
    """The columns of ``repeated_lines``, and ``long``: whether the line has ``MIN_CHARS`` characters."""
    lines = filled_lines(documents.where(F.col("doc_id").isNotNull()))
    groups = line_groups(lines.where(is_long()))
    placed = lines.select("doc_id", "line_no", "key", is_long().alias("long")).join(groups, "key", "left")
    placed = placed.select("doc_id", "line_no", "long", F.coalesce("component", "key").alias("component"))
    kept = placed.groupBy("component").agg(
        F.min(F.struct("doc_id", "line_no")).alias("kept"), F.count(F.lit(1)).alias("n")
    )
    return (
        placed.join(kept.where("n > 1"), "component")
        .where(F.struct("doc_id", "line_no") != F.col("kept"))
        .select(
            "doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"), "long"
        )
    )


def repeated_lines(documents: DataFrame) -> DataFrame:
    """The lines of ``documents`` (doc_id, text) that repeat an earlier line, by document and
    line number: ``doc_id``, ``line_no`` (from 0), ``kept_doc_id`` and ``kept_line_no``.

    Lines of fewer than ``MIN_CHARS`` characters repeat only lines equal to them.  Empty lines
    never count as repeated, nor do lines of rows without an id.  Rows of equal id are the same
    document and give their results each.  NULL text has no lines, and other columns are ignored."""
    return repeats(documents).drop("long")


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without their repeated lines, with all their columns; ``n_chars``, if there,
    is counted anew.  A document that consists of repeated lines alone goes.

    In other documents repeated lines of fewer than ``MIN_CHARS`` characters stay: headings,
    names and brackets are part of the text around them."""
    repeated = repeats(documents).groupBy("doc_id").agg(
        F.collect_set("line_no").alias("repeated"), F.collect_set(F.when(F.col("long"), F.col("line_no"))).alias("long")
    )

    def without(repeated: str) -> Column:
        def left(lines: Column) -> Column:
            places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(repeated))
            return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

        return F.transform(F.array(F.split("row.text", "\n")), left)[0]

    # the row is kept in one piece, so its columns may bear any names
    rows = documents.select("doc_id", F.struct(*documents.columns).alias("row")).join(repeated, "doc_id", "left")
    rows = rows.where(F.col("repeated").isNull() | (F.trim(without("repeated"), F.lit(" \n")) != ""))
    rows = rows.select("row", F.when(F.size("long") > 0, without("long")).otherwise(F.col("row.text")).alias("text"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        row = row.withField("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return rows.select(row.alias("row")).select("row.*")


def repeated_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repeated line of the documents, with the copy that is kept."""
    return repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
