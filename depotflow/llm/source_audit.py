"""Measure how far the sources of a collection diverge in the terms they use.

The counts of a group's terms are the leaves of a segment tree over term ids.  Trees are
hash-consed: subtrees of equal counts are one node, whichever groups they belong to.  Two groups are
compared by walking both trees at once.  Pairs of nodes that occur more than once on the
way are followed, and priced at the leaves, once and weighted by how often they occur.

Terms are dealt into blocks, each with its own trees, so that any number of terms is compared in
parallel; prices are whole numbers, so their sums do not depend on the order.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.llm.stored import stored

# terms are runs of ASCII letters and of all other characters from U+0080; A-Z in lower case
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
LEAST_DOCUMENTS = 3
MOST_TERMS_LISTED = 200

SCALE = 1_000_000_000
COUNTS = "lang string, source string, term binary, n long, docs long"
HELD_TERMS = 1 << 20  # distinct terms counted in a task before they are passed on
ROWS_AT_ONCE = 1 << 16
BLOCK_TERMS = 1 << 14
BLOCK_COUNTS = 1 << 20  # terms times groups in a block
GROUPS_A_TASK = 256


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``COUNTS`` of the texts of a task: occurrences and documents of each term, in UTF-8."""
    n: defaultdict[tuple, Counter] = defaultdict(Counter)
    docs: defaultdict[tuple, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for group, times in n.items():
            for start in range(0, len(times), ROWS_AT_ONCE):
                terms = list(islice(times, start, start + ROWS_AT_ONCE))
                columns = [pa.repeat(pa.scalar(name, pa.string()), len(terms)) for name in group]
                columns += [pa.array(terms, pa.binary())]
                columns += [pa.array(map(count.__getitem__, terms), pa.int64()) for count in (times, docs[group])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch[name].to_pylist() for name in ("lang", "source", "text"))):
            terms, times = text.translate(TERM_BYTES).split(), n[lang, source]
            held -= len(times)
            times.update(terms)
            docs[lang, source].update(set(terms))
            held += len(times)
            if held >= HELD_TERMS:
                yield from counted()
                n.clear()
                docs.clear()
                held = 0
    yield from counted()


class SharedTrees:
    """Segment trees over the columns of ``counts``, one for each row, with equal subtrees shared."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        counts = np.pad(counts, ((0, 0), (0, width - counts.shape[1])), constant_values=-1)  # -1: no term
        self.leaves, nodes = np.unique(counts, return_inverse=True)
        nodes = nodes.reshape(counts.shape)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while nodes.shape[1] > 1:
            size = int(nodes.max()) + 1
            pairs, above = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self._levels.append((pairs // size, pairs % size))
            nodes = above.reshape(len(nodes), -1)
        self._roots = nodes[:, 0]

    def compare(self, row: int, other: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs of leaves that stand at one place in both trees, and their numbers."""
        a, b, times = self._roots[[row]], self._roots[[other]], np.ones(1, np.int64)
        for left, right in reversed(self._levels):
            a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
            size = int(b.max()) + 1
            pairs, which = np.unique(a * size + b, return_inverse=True)
            times = np.bincount(which, np.concatenate([times, times])).astype(np.int64)
            a, b = pairs // size, pairs % size
        return a, b, times


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed share of each count of a group's ``total``, in parts of ``SCALE``, computed exactly."""
    whole = max(total + terms, 1)  # without terms there is nothing to price
    return np.array([1 + SCALE * (int(count) + 1) // whole for count in counts], np.int64)


def exact_sum(values: np.ndarray, times: np.ndarray) -> int:
    """Sum of ``values`` below 2**62, each counted ``times``, without overflow."""
    high, low = values >> 31, values & ((1 << 31) - 1)
    return (int((high * times).sum()) << 31) + int((low * times).sum())


def compare_groups(rows: pd.DataFrame, groups: pd.DataFrame, part: int, parts: int) -> list[tuple]:
    """(source, item, value) over one block of terms, for every ``parts``-th source and all others.

    ``rows`` (source, term, n) holds the counts above 0, ``groups`` (source, total, terms) all sources."""
    groups = groups.sort_values("source", ignore_index=True)
    frequent = rows.groupby("term")["n"].sum().sort_values(ascending=False, kind="stable")
    counts = np.zeros((len(groups), len(frequent)), np.int64)
    counts[groups["source"].searchsorted(rows["source"]), frequent.index.get_indexer(rows["term"])] = rows["n"]
    trees = SharedTrees(counts)
    names, priced = groups["source"].tolist(), trees.leaves >= 0
    share = [shares(np.maximum(trees.leaves, 0), int(g.total), int(g.terms)) for g in groups.itertuples()]
    found = []
    for i in range(part, len(groups), parts):
        for j in range(i + 1, len(groups)):
            a, b, times = trees.compare(i, j)
            a, b, times = a[priced[a]], b[priced[a]], times[priced[a]]
            p, q = share[i][a], share[j][b]
            apart = (p - q) * (p - q)
            found += [(names[i], names[j], exact_sum(apart // q, times)), (names[j], names[i], exact_sum(apart // p, times))]
    return found


PRICES = "lang string, source string, item string, value long"


def price_block(rows: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    lang, part, parts = groups[["lang", "part", "parts"]].iloc[0]
    found = [(lang, *row) for row in compare_groups(rows, groups, part, parts)]
    return pd.DataFrame(found, columns=[field.split()[0] for field in PRICES.split(", ")], dtype=object)


def share(count: Column, total: Column, terms: Column) -> Column:
    """``shares`` as an expression."""
    scaled = ((count + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")).alias("scaled")
    return 1 + F.call_function("div", scaled, (total + terms).cast("decimal(20,0)"))


def kept_terms(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, source, term, n, lang_n, first) for the terms that at least ``least_documents`` documents of a
    language hold: occurrences in the group and in the language; ``first`` marks one row of each term."""
    counts = documents.select("lang", "source", F.col("text").cast("binary")).mapInArrow(count_terms, COUNTS)
    counts = counts.groupBy("lang", "source", F.col("term").cast("string").alias("term"))
    counts = counts.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    counts = counts.select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("lang_docs"),
        (F.min("source").over(term) == F.col("source")).alias("first"),
    )
    return counts.where(F.col("lang_docs") >= least_documents).drop("lang_docs")


def audit_sources(documents: DataFrame, most_terms: int = MOST_TERMS_LISTED) -> DataFrame:
    """(lang, source, part, item, value, rank) for the sources of each language of ``documents`` (lang, source, text).

    A term's share in a group is smoothed by one occurrence and counted in billionths, rounded down, plus one;
    two shares p and q are (p - q)**2 / q apart, rounded down.  Part ``pair`` gives for each other source of the
    language how far the two are apart over all kept terms.  Part ``term`` gives the ``most_terms`` terms that set the
    source apart from its whole language.  Ranks start at 1, largest value first, then by item.

    NULL counts as empty in all three columns; a language without kept terms has pairs of value 0, a
    table without rows has no results, and other columns are ignored."""
    documents = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = stored(kept_terms(documents))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("terms"))
    groups = documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0)
    lang = Window.partitionBy("lang")
    groups = stored(groups.select(
        "lang", "source", "total", F.sum("terms").over(lang).alias("terms"),
        F.sum("total").over(lang).alias("lang_total"), F.count(F.lit(1)).over(lang).alias("groups"),
    ))

    block_terms = F.greatest(F.lit(1), F.least(F.lit(BLOCK_TERMS), F.expr(f"{BLOCK_COUNTS} div groups")))
    languages = groups.select(
        "lang", F.greatest(F.lit(1), F.ceil(F.col("terms") / block_terms)).alias("blocks"),
        F.ceil(F.col("groups") / GROUPS_A_TASK).alias("parts"),
    ).distinct()

    def dealt(rows: DataFrame, block: Column) -> DataFrame:
        rows = rows.join(languages, "lang").select(*rows.columns, F.col("parts").alias("parts"), block.alias("block"))
        return rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    terms = dealt(kept.select("lang", "source", "term", "n"), F.pmod(F.xxhash64("term"), F.col("blocks")))
    sources = dealt(groups.select("lang", "source", "total", "terms"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = ["lang", "block", "part"]
    prices = terms.groupBy(*keys).cogroup(sources.groupBy(*keys)).applyInPandas(price_block, PRICES)
    pairs = prices.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    here = share(F.col("n"), F.col("total"), F.col("terms"))
    everywhere = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    listed = kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), here.alias("p"), everywhere.alias("q"))
    listed = listed.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    listed = listed.select("*", F.lit("term").alias("part"), rank).where(F.col("rank") <= most_terms)
    return pairs.select("*", F.lit("pair").alias("part"), rank).select(*columns).union(listed.select(*columns))


def audited_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Divergence of all sources of the documents."""
    return audit_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
