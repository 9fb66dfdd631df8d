"""Find benchmark items inside documents, however long the documents are.

Texts are sets of hashed five-word shingles.  The similarity of a short item and a long
document says little, so items are partitioned by size, and for each size documents are
searched in overlapping windows of twice that size: an item that a document holds lies
wholly in one window and makes up a good part of it.  The ``SKETCH`` smallest hashes of
an item and of a window are their MinHash sketches; a common hash makes the document a
candidate, whose exact share of the item's shingles then decides.  An item of fewer than
five words is one run of that many words, and is looked up among all such runs.  At a share of
``LEAST_SHARE`` a search misses fewer than one passage in a thousand.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
LEAST_SHARE = 0.8
SKETCH = 32


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with ``value`` computed once, however often the result reads it."""
    return F.transform(F.array(value), result)[0]


def word_hashes(text: Column) -> Column:
    """A hash of each word.  Words are runs of letters and digits in lower case; NULL has none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def runs(hashes: Column, length: int) -> Column:
    """A hash of each run of ``length`` words, in order."""
    run = F.transform(hashes, lambda first, i: F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, length)]))
    return F.slice(run, F.lit(1), F.greatest(F.size(hashes) - length + 1, F.lit(0)))


def shingles(text: Column, short: Sequence[int] = ()) -> Column:
    """Hashes of each run of five words, in order, then of each run of the ``short`` lengths."""
    lengths = [SHINGLE_WORDS, *short]
    return _with(word_hashes(text), lambda hashes: F.concat(*[runs(hashes, length) for length in lengths]))


def smallest(hashes: Column) -> Column:
    return F.slice(F.array_sort(F.array_distinct(hashes)), 1, SKETCH)


def window_sketches(hashes: Column, sizes: list[int]) -> Column:
    """The sketches of a document's windows for items of up to each of ``sizes`` shingles,
    joined into one array.  A window no larger than a sketch is its own sketch, and then
    so is the document, which covers the other sizes as well."""
    if min(sizes) * 2 <= SKETCH:
        return F.array_distinct(hashes)

    def windows(document: Column, size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(document), F.lit(1)), F.lit(size))
        return F.flatten(F.transform(starts, lambda start: smallest(F.slice(document, start, 2 * size))))

    return _with(hashes, lambda document: F.array_distinct(F.concat(*[windows(document, size) for size in sizes])))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """(doc_id, item_id, n_shingles, share) for each item of ``benchmark`` (item_id, text) of
    which a document of ``documents`` (doc_id, text) holds at least ``LEAST_SHARE``.

    Items of fewer than ``least_words`` words are not searched for, nor are rows without an id.  Rows
    that repeat an id count as one document or item per text and give one result, with the
    largest share.  Other columns are ignored."""
    words = benchmark.where(F.col("item_id").isNotNull()).select("item_id", word_hashes(F.col("text")).alias("words"))
    words = words.select("*", F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("length"))
    item = F.coalesce(*[
        F.when(F.col("length") == length, F.array_distinct(runs(F.col("words"), length)))
        for length in range(1, SHINGLE_WORDS + 1)
    ])
    items = words.where((F.col("length") > 0) & (F.size("words") >= least_words)).select("item_id", "length", item.alias("item"))
    # sizes double, so there are only a few of them whatever the number of items
    power = F.ceil(F.log2(F.size("item"))).cast("int")
    kinds = items.select("length", power.alias("power")).distinct().orderBy("length", "power").collect()
    sizes = [2**kind.power for kind in kinds if kind.length == SHINGLE_WORDS]
    short = [kind.length for kind in kinds if kind.length < SHINGLE_WORDS]
    texts = documents.select("doc_id", "text")
    if not sizes:
        sizes = [SKETCH]
    sketches = window_sketches(shingles(F.col("text")), sizes)
    if short:
        every = _with(word_hashes(F.col("text")), lambda hashes: F.concat(*[runs(hashes, length) for length in short]))
        sketches = F.array_union(sketches, every)
    sketched = texts.select("doc_id", F.explode(sketches).alias("hash"))
    candidates = (
        sketched.join(items.select("item_id", F.explode(smallest(F.col("item"))).alias("hash")), "hash")
        .select("doc_id", "item_id")
        .distinct()
    )
    share = F.size(F.array_intersect("item", "document")) / F.size("item")
    return (
        texts.join(candidates.groupBy("doc_id").agg(F.collect_set("item_id").alias("item_ids")), "doc_id")
        .select("doc_id", "item_ids", shingles(F.col("text"), short).alias("document"))
        .select("doc_id", "document", F.explode("item_ids").alias("item_id"))
        .join(items, "item_id")
        .select("doc_id", "item_id", F.size("item").alias("n_shingles"), share.alias("share"))
        .where(F.col("share") >= LEAST_SHARE)
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_shingles").cast("long").alias("n_shingles"), F.max("share").alias("share"))
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item of five words or more, with all their
    columns; rows without an id stay.  Shorter items are everyday phrases, found in clean texts too."""
    found = find_benchmark_items(documents, benchmark, SHINGLE_WORDS).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    documents, benchmark = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_benchmark_items(documents, benchmark)
