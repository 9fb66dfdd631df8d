"""Link documents whose word shingles overlap almost wholly, without comparing all pairs.

Two sets with a high Jaccard similarity must share one of their first few shingles in
*every* fixed order of all shingles, and only few shingles of either set may come before it.
Two orders are used, each shuffled by its own hash, with shingles that are frequent in the
collection last, so that common passages bring no documents together.  Before those come the
shingles that variants of one text share, so that each variant is looked up by what it has of
its own.  Candidates are the pairs that meet in both orders; what their first shingles show of their difference rules
out most of them before whole sets are compared.

Documents with equal sets are one node.  Groups of near copies are joined in two steps, so
that they are not compared pair by pair: each document is first compared with the one that
shares most first shingles with it among the leaders of its shingles; only pairs
that this leaves in different components are then compared.  Documents that share a
long passage but have too much text of their own never meet: their own shingles come first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.components import connected_components, joined_components
from depotflow.llm.sorted_arrays import distinct
from depotflow.llm.stored import stored, stored_ids, working_tables

SHINGLE_WORDS = 3
PERCENT = 90

# Shingles found in at least this share of a block of texts are counted as frequent.  Only
# the speed depends on how many are known, so the list sent to every task has a fixed size.
FREQUENT_SHARE = 0.002
BLOCK_SHINGLES = 1 << 21
MOST_FREQUENT = 1 << 18

# Texts with one of their least shingles in common are taken for variants of one text.  What they
# share is marked in a table of bits of a fixed size.  This too changes only the speed: a shingle
# that is marked by chance comes later in the order, for all documents alike.
LEAST_SHINGLES = 8
MARK_BITS = 27
MAP_BITS = 15  # of Spark's bitmaps
NO_MARKS = np.zeros(0, np.uint8)

WORD_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
ORDERS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))


def _mixed(hashes: np.ndarray, factor: np.uint64) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * factor
    return hashes ^ (hashes >> np.uint64(29))


Shingler = Callable[[str | None], np.ndarray]


def shingle_set(text: str | None, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words, A-Z in lower case; a shorter text
    is one run, and a text without words has none.  Words end at ASCII white space."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(len(words) - length + 1, min(len(words), 1))
    mixed = np.full(runs, np.uint64(min(len(words), length)))
    for i in range(min(len(words), length)):
        mixed = _mixed(mixed + hashes[i : i + runs], WORD_FACTORS[i % len(WORD_FACTORS)])
    return distinct(mixed)


def frequent_in_blocks(batches: Iterable[pd.DataFrame], shingled: Shingler) -> Iterator[pd.DataFrame]:
    """Shingles, with document counts, that are frequent within a block of texts."""
    block: list[np.ndarray] = []

    def counted() -> pd.DataFrame:
        shingles = np.sort(np.concatenate([*block, np.zeros(0, np.uint64)]))
        starts = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]))
        counts = np.diff(starts, append=len(shingles))
        often = counts >= max(3, FREQUENT_SHARE * len(block))
        return pd.DataFrame({"shingle": shingles[starts[often]].view(np.int64), "n": counts[often]})

    size = 0
    for batch in batches:
        for text in batch["text"]:
            block.append(shingled(text))
            size += len(block[-1])
            if size >= BLOCK_SHINGLES:
                yield counted()
                block.clear()
                size = 0
    yield counted()


def frequent_shingles(documents: DataFrame, shingled: Shingler) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and how often each was counted (as a power of 2)."""
    found = documents.select("text").mapInPandas(
        lambda batches: frequent_in_blocks(batches, shingled), "shingle long, n long"
    )
    most = found.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT)
    rows = most.toPandas().sort_values("shingle")
    shingles, counts = rows["shingle"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.float64)
    order = np.argsort(shingles)
    return shingles[order], np.log2(counts[order]).astype(np.uint64) + np.uint64(1)


def few_apart(apart: Column, both: Column, percent: int) -> Column:
    """Whether sets of ``both`` shingles together can be similar with ``apart`` of them in one set only."""
    return (100 + percent) * apart <= (100 - percent) * both


def shared_by_variants(documents: DataFrame, shingled: Shingler) -> np.ndarray:
    """A table of ``2 ** MARK_BITS`` bits that marks the shingles which variants of one text share.

    Of all texts that have a certain least shingle, two different ones stand for the rest."""
    kind = dict(documents.dtypes)["doc_id"]

    def least(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingled(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "digest": [xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1 for shingles in sets],
                "least": [shingles[:LEAST_SHINGLES].view(np.int64) for shingles in sets],
            })

    with working_tables() as keep:
        texts = documents.select("doc_id", "text").where("doc_id is not null")
        texts = texts.mapInPandas(least, f"doc_id {kind}, digest long, least array<long>")
        texts = texts.select(F.explode("least").alias("shingle"), F.struct("digest", "doc_id").alias("text"))
        ends = texts.groupBy("shingle").agg(F.min("text").alias("low"), F.max("text").alias("high"), F.count(F.lit(1)).alias("n"))
        ends = ends.where("n > 2 and low.digest != high.digest").select(F.explode(F.array("low", "high")).alias("text"))
        chosen = ends.groupBy("text.digest").agg(F.min("text.doc_id").alias("doc_id")).select("doc_id")
        shingles = sets_of(documents, chosen, shingled).select(F.explode("shingles").alias("shingle"))
        shared = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        bit = F.shiftrightunsigned("shingle", 64 - MARK_BITS)
        maps = shared.groupBy(F.shiftright(bit, MAP_BITS).alias("part")).agg(
            F.bitmap_construct_agg(bit % (1 << MAP_BITS)).alias("bits")
        )
        marks = np.zeros((1 << MARK_BITS - MAP_BITS, 1 << MAP_BITS - 3), np.uint8)
        for part, bits in keep(maps).toLocalIterator():
            marks[part] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def first_shingles(
    shingles: np.ndarray, percent: int, frequent: np.ndarray, powers: np.ndarray, marks: np.ndarray = NO_MARKS
) -> list[np.ndarray]:
    """For each order, the shingles that any set similar enough to this one must meet.

    A shingle is given by its place in the order: frequency first, then the order's hash.
    Shingles in ``marks`` come between rare and frequent ones."""
    n = len(shingles)
    needed = n - (percent * n + 99) // 100 + 1 if n else 0
    frequency = np.zeros(n, np.uint64)
    if len(marks):
        bit = shingles >> np.uint64(64 - MARK_BITS)
        frequency = (marks[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(np.uint64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        frequency = np.where(frequent[at] == shingles, powers[at], frequency)
    places = [frequency << np.uint64(57) | _mixed(shingles, factor) >> np.uint64(7) for factor in ORDERS]
    return [np.sort(place)[:needed].view(np.int64) for place in places]


def described(documents: DataFrame, shingled: Shingler, percent: int, marks: np.ndarray = NO_MARKS) -> DataFrame:
    """(doc_id, n_shingles, digest, first_a, first_b): what the search needs of each text."""
    known = documents.sparkSession.sparkContext.broadcast((*frequent_shingles(documents, shingled), marks))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingled(text) for text in batch["text"]]
            firsts = [first_shingles(shingles, percent, *known.value) for shingles in sets]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
                "first_a": [first[0] for first in firsts],
                "first_b": [first[1] for first in firsts],
            })

    kind = dict(documents.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_shingles long, digest binary, first_a array<long>, first_b array<long>"
    return documents.select("doc_id", "text").mapInPandas(describe, schema)


def sets_of(documents: DataFrame, wanted: DataFrame, shingled: Shingler) -> DataFrame:
    """(doc_id, shingles) of the documents whose ids are in ``wanted``."""

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingled(text).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})

    texts = documents.select("doc_id", "text").join(stored_ids(wanted), "doc_id", "left_semi")
    return texts.mapInPandas(shingle, f"doc_id {dict(documents.dtypes)['doc_id']}, shingles array<long>")


def similar(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, shingled: Shingler, percent: int) -> DataFrame:
    """The pairs (a, b) of ``nodes`` that are similar.

    Up to the place where the shorter of two lists of first shingles ends, both lists are complete,
    so the shingles found there in one list only are a part of the sets' difference."""
    with working_tables() as keep:
        second = nodes.select("doc_id", "n_shingles", "first_b")
        listed = pairs.join(second.toDF("a", "n_a", "of_a"), "a").join(second.toDF("b", "n_b", "of_b"), "b")
        end = F.least(F.element_at("of_a", -1), F.element_at("of_b", -1))
        listed = listed.withColumn("end", end).withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
        seen = F.expr("size(filter(of_a, place -> place <= end)) + size(filter(of_b, place -> place <= end))")
        close = few_apart(seen - 2 * F.col("common"), F.col("n_a") + F.col("n_b"), percent)
        pairs = keep(listed.where((F.col("common") > 0) & close).select("a", "b"))

        sets = keep(sets_of(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), shingled))
        whole = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        both, common = F.size("set_a") + F.size("set_b"), F.size(F.array_intersect("set_a", "set_b"))
        compared = whole.select("a", "b", both.alias("both"), common.alias("common"))
        close = few_apart(F.col("both") - 2 * F.col("common"), F.col("both"), percent)
        return stored(compared.where(close).select("a", "b"))


def meeting(firsts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b), a < b, of different components that meet early enough in one order.

    ``firsts`` has a row for each first shingle: (shingle, at, doc_id, n_shingles, component), with
    ``at`` of the document's shingles before it.  None of those is in the other set if this is the
    first common shingle, so one of the two documents must have it in the first half of its list, and
    no more shingles are common than either set has from there on."""
    mixed = firsts.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    firsts = firsts.join(mixed.where("low != high").select("shingle"), "shingle", "left_semi")
    early = firsts.where(few_apart(F.col("at"), F.col("n_shingles"), percent))
    pairs = early.toDF("shingle", "at_a", "a", "n_a", "in_a").join(
        firsts.toDF("shingle", "at_b", "b", "n_b", "in_b"), "shingle"
    )
    most_common = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    close = (100 + percent) * most_common >= percent * (F.col("n_a") + F.col("n_b"))
    pairs = pairs.where((F.col("in_a") != F.col("in_b")) & close)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def pairs_between_groups(met: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The pairs of ``meeting`` for first shingles (shingle, at, doc_id, n_shingles) of nodes that
    ``groups`` (doc_id, component) has in different components or not at all."""
    component = F.coalesce("component", "doc_id").alias("component")
    firsts = met.join(groups, "doc_id", "left").select("shingle", "at", "doc_id", "n_shingles", component)
    return meeting(firsts, percent)


def links_between_groups(
    met: DataFrame, nodes: DataFrame, groups: DataFrame, documents: DataFrame, shingled: Shingler, percent: int
) -> DataFrame:
    """Links (a, b) between all similar ``nodes`` that ``groups`` (doc_id, component) has in
    different components or not at all.

    ``nodes`` are rows of ``described``; ``met`` has their first shingles in the first order, at
    least those that two nodes share."""
    with working_tables() as keep:
        pairs = keep(pairs_between_groups(met, groups, percent))
        paired = stored_ids(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
        again = nodes.join(paired, "doc_id", "left_semi")
        again = again.select(F.posexplode("first_b").alias("at", "shingle"), "doc_id", "n_shingles")
        both = pairs.join(pairs_between_groups(again, groups, percent), ["a", "b"], "left_semi")
        return similar(both, nodes, documents, shingled, percent)


def link_documents(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    Documents link when their sets of shingles of ``shingle_words`` words have a Jaccard
    similarity of at least ``percent`` percent; a component is named by its smallest doc_id.
    Texts without words (NULL too) link with nothing.  doc_id must be unique and not NULL: a
    row without an id has no component.  Other columns are ignored."""
    with working_tables() as keep:
        shingled = partial(shingle_set, length=shingle_words)
        rows = keep(described(documents, shingled, percent, shared_by_variants(documents, shingled)))
        filled = rows.where("n_shingles > 0 and doc_id is not null")
        equal = keep(filled.groupBy("digest").agg(F.min("doc_id").alias("node_id"), F.count(F.lit(1)).alias("n")))
        copies = filled.select("digest", "doc_id").join(equal.where("n > 1"), "digest").where("doc_id != node_id")
        nodes = filled.join(stored_ids(copies.select("doc_id")), "doc_id", "left_anti")

        met = nodes.select(F.posexplode("first_a").alias("at", "shingle"), "doc_id", "n_shingles")
        leaders = met.groupBy("shingle").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("n"))
        met = keep(met.join(leaders.where("n > 1").drop("n"), "shingle"))
        shared = met.where("doc_id != leader").groupBy("doc_id", "leader").agg(F.count(F.lit(1)).alias("n"))
        nearest = shared.groupBy("doc_id").agg(F.max_by("leader", F.struct("n", "leader")).alias("leader"))
        links = similar(nearest.toDF("b", "a"), nodes, documents, shingled, percent)

        groups = connected_components(links).toDF("doc_id", "component")
        links = links_between_groups(met, nodes, groups, documents, shingled, percent)
        components = joined_components(groups.toDF("node", "component"), links).toDF("node_id", "component_id")
        named = equal.join(components, "node_id", "left")
        named = named.select("digest", F.coalesce("component_id", "node_id").alias("component_id"))
        component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        return stored(
            rows.join(named, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"))
        )


def keep_one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``documents`` with one document of each component, the one with the smallest id, with all
    columns; rows without an id stay."""
    copies = link_documents(documents, shingle_words, percent).where("component_id != doc_id").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shingle count and component of every document."""
    return link_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
