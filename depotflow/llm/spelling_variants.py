"""Group spelling variants: words one inserted, deleted or replaced letter apart.

Such words share the first or the second half of their letters, so words are dealt to
blocks by either half.  The words of a block stand in a trie whose levels are the numbers
of letters of successive groups of letters.  A depth-first search for the neighbours of a word
follows its own counts and may spend one letter too many and one too few on the way;
the words at the leaves that it reaches are compared letter by letter.

One search serves all words of many blocks at once, and arrays stand for the trie: a branch of the
search is one way to spend the budget, and the words that find no node on it drop out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.stored import stored

LEAST_CHARS, LEAST_COUNT = 7, 2
LEAST_RATIO = 10  # how much more frequent the usual form of a word is
CHANGED_ONE_IN = 31

LETTER_GROUPS = 8
TRIE_CHARS = 1 << 22  # letters of the words in one trie, but for a block that cannot be divided

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = [chr(code) for code in range(256) if chr(code).isascii() and chr(code).isalpha() or code >= 0xC0]
FOUND = "word string, n_near long, near_n long, near string, shorter int, last boolean, block long, n long"


def word_counts(documents: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """(word, n) over the whole texts of ``documents`` (doc_id, text), for words of at least
    ``least_chars`` letters, A-Z in lower case.

    One in ``CHANGED_ONE_IN`` of the pairs of document and word, picked by checksum, loses one letter:
    misspellings with a known answer, by which the grouping can be judged."""
    runs = F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{least_chars},}}"), 0)
    words = documents.select("doc_id", F.explode(runs).alias("word"))
    words = words.select("doc_id", F.translate("word", UPPER, LOWER).alias("word"))
    checksum = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "word").cast("binary"))
    words = words.select("word", checksum.alias("h"))
    changed = F.expr("concat(left(word, int(h % char_length(word))), substring(word, int(h % char_length(word)) + 2))")
    words = words.select(F.when(F.col("h") % CHANGED_ONE_IN == 0, changed).otherwise(F.col("word")).alias("word"))
    return words.where(F.char_length("word") >= least_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def in_blocks(words: DataFrame) -> DataFrame:
    """(shorter, last, block, own, word, n): the blocks of each word of ``words`` (word, n), one for
    each half, for neighbours at least as long as the word and for those one letter shorter.

    Halves are measured by ``shorter``, the length of the shorter word of a pair, so that a
    changed letter lies in one of them only."""
    size = F.char_length("word")
    sized = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("shorter"))
    half = F.expr("shorter div 2")
    sides = F.array(F.left("word", half), F.right("word", F.col("shorter") - half))
    sized = sized.select("word", "n", "shorter", F.posexplode(sides).alias("side", "half"))
    block = F.xxhash64("shorter", "side", "half")
    return sized.select("shorter", (F.col("side") == 1).alias("last"), block.alias("block"), F.lit(True).alias("own"), "word", "n")


def divided(rows: DataFrame) -> DataFrame:
    """Blocks cut into the leaves of their tries.  Each word goes to the leaf of its own counts and, not
    as its ``own``, to those with one letter less, where words with another letter in its place meet it."""
    groups = ["".join(c for c in LETTERS if ord(c) % LETTER_GROUPS == g) for g in range(LETTER_GROUPS)]
    size = F.char_length("word")
    counts = [size - F.char_length(F.translate("word", group, "")) for group in groups]

    def leaf(less: int | None) -> Column:
        own = F.lit(less is None)
        return F.struct(own.alias("own"), F.xxhash64("block", *[c - int(g == less) for g, c in enumerate(counts)]).alias("block"))

    leaves = F.array(leaf(None), *[F.when(counts[g] > 0, leaf(g)) for g in range(LETTER_GROUPS)])
    rows = rows.select("shorter", "last", F.explode(leaves).alias("leaf"), "word", "n").where("leaf is not null")
    return rows.select("shorter", "last", "leaf.block", "leaf.own", "word", "n")


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Number of letters of each group in each row of ``letters``, where 0 is no letter."""
    groups = np.where(letters == 0, LETTER_GROUPS, letters % LETTER_GROUPS)
    return np.stack([(groups == group).sum(axis=1) for group in range(LETTER_GROUPS)], axis=1)


class CountTrie:
    """Rows of a table in a trie: the root has a child for each block, and the levels below
    have one for each number of letters of one group."""

    def __init__(self, blocks: np.ndarray, counts: np.ndarray, pairs_at_once: int):
        self._at_once = pairs_at_once
        self._counts = counts + 1  # so that one too few is no negative number
        self._width = int(counts.max(initial=0)) + 3
        self._blocks = node = blocks
        self._levels = []
        for level in range(counts.shape[1]):
            nodes, node = np.unique(node * self._width + self._counts[:, level], return_inverse=True)
            self._levels.append(nodes)
        self._rows = np.argsort(node, kind="stable")
        self._starts = np.searchsorted(node[self._rows], np.arange(len(self._levels[-1]) + 1))

    def near(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (row, other row) of a block whose counts differ by at most one letter too many
        and one too few; a bounded number at once."""
        yield from self._search(0, np.arange(len(self._blocks)), self._blocks, 1, 1)

    def _search(self, level: int, rows: np.ndarray, nodes: np.ndarray, surplus: int, deficit: int) -> Iterator:
        if not len(rows):
            return
        if level == len(self._levels):
            yield from self._leaves(rows, nodes)
            return
        known = self._levels[level]
        for change in range(-deficit, surplus + 1):
            wanted = nodes * self._width + self._counts[rows, level] + change
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            there = known[at] == wanted
            yield from self._search(
                level + 1, rows[there], at[there], surplus - (change > 0), deficit - (change < 0)
            )

    def _leaves(self, rows: np.ndarray, leaves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sizes = self._starts[leaves + 1] - self._starts[leaves]
        ends = np.cumsum(sizes)
        for start in range(0, int(ends[-1]), self._at_once):
            pair = np.arange(start, min(start + self._at_once, int(ends[-1])))
            of = np.searchsorted(ends, pair, side="right")
            yield rows[of], self._rows[self._starts[leaves[of]] + pair - (ends[of] - sizes[of])]


def one_letter_apart(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether one inserted, deleted or replaced letter makes row of ``a`` into row of ``b``."""
    longer = np.where((size_a >= size_b)[:, None], a, b)
    shorter = np.where((size_a >= size_b)[:, None], b, a)
    size = np.minimum(size_a, size_b)
    places = np.arange(a.shape[1])
    differ = (longer != shorter) & (places < size[:, None])
    moved = np.zeros_like(differ)
    moved[:, :-1] = (longer[:, 1:] != shorter[:, :-1]) & (places[:-1] < size[:, None])
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), size)
    after = np.where(moved.any(axis=1), a.shape[1] - moved[:, ::-1].argmax(axis=1), 0)
    return np.where(size_a == size_b, differ.sum(axis=1) == 1, (abs(size_a - size_b) == 1) & (after <= first))


def neighbours(rows: pd.DataFrame) -> pd.DataFrame:
    """(word, n_near, near_n, near) for each word of whole blocks that has neighbours there: their
    number, and the most frequent one.

    Each pair counts in one block only: that of the shorter word's length, of the first half if both
    halves are equal, and, in divided blocks, of the words' own counts if these are equal."""
    words = np.array([word.encode("latin-1") for word in rows["word"]])
    letters = words.view(np.uint8).reshape(len(words), -1)
    size, n = rows["word"].str.len().to_numpy(), rows["n"].to_numpy()
    shorter, last, own = (rows[name].to_numpy() for name in ("shorter", "last", "own"))
    counts = letter_counts(letters)
    places = np.arange(letters.shape[1])
    rank = np.empty(len(words), np.int64)
    rank[np.argsort(words, kind="stable")] = np.arange(len(words))

    found = [np.zeros((2, 0), np.int64)]
    trie = CountTrie(np.unique(rows["block"], return_inverse=True)[1], counts, 1 + TRIE_CHARS // len(places))
    for row, other in trie.near():
        right = (row != other) & (np.minimum(size[row], size[other]) == shorter[row])
        right &= own[row] | (counts[row] != counts[other]).any(axis=1)
        row, other = row[right], other[right]
        a, b = letters[row], letters[other]
        right = ~last[row] | ((a != b) & (places < (shorter[row] // 2)[:, None])).any(axis=1)
        right &= one_letter_apart(a, b, size[row], size[other])
        found.append(np.stack([row[right], other[right]]))
    row, other = np.concatenate(found, axis=1)
    best = np.lexsort((rank[other], -n[other], row))
    row, other = row[best], other[best]
    first = np.flatnonzero(np.diff(row, prepend=-1))
    word = rows["word"].to_numpy()
    return pd.DataFrame({
        "word": word[row[first]], "n_near": np.diff(first, append=len(row)),
        "near_n": n[other[first]], "near": word[other[first]],
    })


def search_blocks(batches: Iterable[pd.DataFrame], divisible: bool = True) -> Iterator[pd.DataFrame]:
    """``FOUND`` rows for the words of one partition, which arrive block by block.

    A ``divisible`` block that is too large for one trie is not held: its rows come out as they are, with
    ``n_near`` NULL."""
    names = [field.split()[0] for field in FOUND.split(", ")]

    def result(rows: pd.DataFrame) -> pd.DataFrame:
        whole = {name: "Int64" for name in ("n_near", "near_n", "shorter", "block", "n")}
        return rows.reindex(columns=names).astype(whole | {"last": "boolean", "word": object, "near": object})

    held, chars, crowded = [], 0, None
    for batch in batches:
        if crowded is not None:
            rest = batch["block"] == crowded
            yield result(batch[rest])
            batch = batch[~rest]
        if batch.empty:
            continue
        held.append(batch)
        chars += len(batch) * int(batch["word"].str.len().max())
        if chars < TRIE_CHARS:
            continue
        rows = pd.concat(held, ignore_index=True)
        open_block = rows["block"].iloc[-1]
        is_open = rows["block"] == open_block
        if not is_open.all():
            yield result(neighbours(rows[~is_open]))
            rows = rows[is_open]
        chars = len(rows) * int(rows["word"].str.len().max())
        held = [rows]
        if divisible and chars >= TRIE_CHARS:
            yield result(rows)
            held, chars, crowded = [], 0, open_block
    if held:
        yield result(neighbours(pd.concat(held, ignore_index=True)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near) for each of ``words`` (word, n) that has neighbours: how many, and the
    most frequent one (the first in order of code points among equals) with its count."""

    def search(rows: DataFrame, divisible: bool) -> DataFrame:
        ordered = rows.repartition("block").sortWithinPartitions("shorter", "block")
        return stored(ordered.mapInPandas(lambda batches: search_blocks(batches, divisible), FOUND))

    found = search(in_blocks(words), divisible=True)
    crowded = found.where("n_near is null")
    if not crowded.isEmpty():
        found = found.union(search(divided(crowded), divisible=False))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = found.where("n_near is not null").groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return near.select("word", "n_near", (-F.col("best.minus_n")).alias("near_n"), "best.near")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of ``forms`` (word, form) ends when forms are followed.  Each round
    doubles the steps taken; a form is always more frequent than its word, so there are no cycles."""
    forms = stored(forms)
    while True:
        onward = forms.toDF("form", "next")
        if forms.join(onward, "form", "left_semi").isEmpty():
            return forms.toDF("word", "root")
        forms = stored(forms.join(onward, "form", "left").select("word", F.coalesce("next", "form").alias("form")))


def group_variants(words: DataFrame, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of ``words`` (word, n), distinct words of the letters
    A-Z, a-z and U+00C0 to U+00FF.

    ``n_near`` counts the words one letter apart.  The most frequent of them is the word's ``form`` if it is at
    least ``least_ratio`` times as frequent, else ``form`` and ``form_n`` are NULL.  ``root`` ends the chain of
    forms; a word without form is its own root."""
    words = stored(words.select("word", "n"))
    usual = F.col("near_n") >= least_ratio * F.col("n")
    judged = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n"),
    ))
    roots = last_forms(judged.where("form is not null").select("word", "form"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spelling variants among the words that the documents hold at least ``LEAST_COUNT`` times."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return group_variants(word_counts(documents).where(F.col("n") >= LEAST_COUNT))
