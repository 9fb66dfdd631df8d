"""Count the tokens a unigram tokenizer makes of a text, without making them.

An Aho-Corasick automaton over the vocabulary lists every piece that ends at each
character of a word; a Viterbi pass keeps, per position, the score of the best
segmentation so far and its number of pieces.  Scores are summed and ties broken as
the tokenizer does: the segmentation whose last piece starts earliest stays.  A
character outside the vocabulary scores ten less than the lowest piece; it counts as
one token per UTF-8 byte if the vocabulary has byte pieces, else a run of them is one.

A space starts a new word, so words are counted once per task and remembered (up to
``REMEMBERED_WORDS`` of them, which limits memory and never the result).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 1 << 18
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """(piece, score) of each id of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def word_counter(vocabulary: list[tuple[str, float]]) -> Callable[[str], int]:
    """A function from a word to its number of tokens."""
    pieces = ahocorasick.Automaton()
    for piece, score in vocabulary:
        if piece:
            pieces.add_word(piece, (len(piece), score))
    pieces.make_automaton()
    unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
    names = {piece for piece, _ in vocabulary}
    has_bytes = all(f"<0x{b:02X}>" in names for b in range(256))

    @lru_cache(maxsize=REMEMBERED_WORDS)
    def count(word: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in pieces.iter(word):  # longest piece first at each end
            ends[end].append(match)
        best, tokens, after_unknown = [0.0], [0], [False]
        for end, matches in enumerate(ends):
            top, number, is_unknown = None, 0, False
            for length, score in matches:
                start = end + 1 - length
                if top is None or best[start] + score > top:
                    top, number = best[start] + score, tokens[start] + 1
            if not matches or matches[-1][0] != 1:
                if top is None or best[end] + unknown > top:
                    top, is_unknown = best[end] + unknown, True
                    if has_bytes:
                        number = tokens[end] + len(word[end].encode())
                    else:
                        number = tokens[end] + (not after_unknown[end])
            best.append(top)
            tokens.append(number)
            after_unknown.append(is_unknown)
        return tokens[-1]

    return count


def count_tokens(text: str | None, count: Callable[[str], int]) -> int:
    """Tokens of a whole text; none for NULL or empty text."""
    if not text:
        return 0
    words = text.replace(" ", SPACE).split(SPACE)
    if len(words) > 1 and not words[0]:  # the text starts with a space of its own
        words = words[1:]
    return sum(map(count, [SPACE + word for word in words]))


def token_count(text: Column, vocabulary_path: str) -> Column:
    """Number of tokens of each text (long, 0 for NULL)."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = word_counter(read_vocabulary(vocabulary_path))
        for texts in batches:
            yield pd.Series([count_tokens(text, count) for text in texts], dtype="int64")

    return counted(text)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Characters and tokens of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return documents.select(
        "doc_id",
        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
        token_count(F.col("text"), vocabulary).alias("n_tokens"),
    )
