"""Pack documents into training sequences, similar documents side by side.

Each document's tokens are summed as hashed, randomly projected vectors; the direction
of the sum in ``DIMENSIONS`` dimensions is a point, and its place on a Hilbert curve
is the sort key, so that documents near each other in content are near each other in
the order.  Along the order, tokens are cut into sequences of fixed length.  Only the last
sequence of each task is short, so padding stays below one sequence per task.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.stored import stored

if TYPE_CHECKING:
    from tokenizers import Encoding

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
TOKENIZER_FILE = "word_bpe_49k.json"

DIMENSIONS = 3
GRID_BITS = 16
HASHED_SIZE = 1024
SEED = 20240229
REMEMBERED_WORDS = 1 << 19
BATCH_TEXTS = 1000
RUN_WORDS = 100
MARK = "\x01"  # one token, and not white space
SENTENCE_ENDS = ".,;:!?"


def token_points(n_tokens: int) -> np.ndarray:
    """What each token id adds to its document's point: its sign and slot in a hashed
    vector of ``HASHED_SIZE`` numbers, times a random projection of that vector."""
    random = np.random.default_rng(SEED)
    projection = random.standard_normal((HASHED_SIZE, DIMENSIONS))
    slots, signs = random.integers(0, HASHED_SIZE, n_tokens), random.choice([-1.0, 1.0], n_tokens)
    return projection[slots] * signs[:, None]


def hilbert_key(points: np.ndarray, bits: int = GRID_BITS) -> np.ndarray:
    """Place along the Hilbert curve of points on a grid of 2**bits cells a side.

    Per Skilling, "Programming the Hilbert curve": cells are turned level by level, Gray
    coded, and the bits of all dimensions interleaved."""
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit = 1 << level
        low = bit - 1
        for i in range(len(x)):
            inverted = (x[i] & bit) != 0
            swap = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> level) & 1)
    return key


def ends_in_letter(word: str) -> bool:
    """Whether the last letter is still one, without accents of its own, when the tokenizer has normalised it."""
    return unicodedata.normalize("NFC", word[-1:]).lower().isalpha()


class WordTokenizer:
    """Token ids of texts as the bytes of little-endian numbers, two bytes each if they fit.

    The tokenizer never joins text across a space or line break, nor a letter and the end of a sentence
    after it.  So each word is encoded once, without such an end, and remembered; when the memory is
    full, only words that were met again stay."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # a task has one core; threads of its own only cost time and memory
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self.size = self._tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        (self._mark,) = self._tokenizer.encode(MARK, add_special_tokens=False).ids
        suffix = self._tokenizer.model.end_of_word_suffix
        self._last = np.zeros(self.size, bool)  # whether each token ends a word
        self._last[[i for token, i in self._tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self._known: dict[str, bytes] = {}
        self._again: set[str] = set()  # known words that later texts held too

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        lines = pc.replace_substring(pa.array([text or "" for text in texts], pa.string()), "\n", " ")
        split = pc.split_pattern(lines, " ")
        numbered = split.flatten().dictionary_encode()
        words = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = numbered.indices.to_numpy()
        self._learn(set(words))
        encoded = [self._known[word] for word in words]

        ids = np.frombuffer(b"".join(encoded), self.kind)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // self.kind.itemsize
        starts, lengths = np.cumsum(sizes) - sizes, sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = ids[np.repeat(starts[numbers] - ends[:-1], lengths) + np.arange(ends[-1])]
        ends = ends[split.offsets.to_numpy()]
        return [ids[start:end].tobytes() for start, end in zip(ends[:-1], ends[1:], strict=True)]

    def _learn(self, words: set[str]) -> None:
        new = words.difference(self._known)
        self._again |= words.difference(new)
        if len(self._known) + len(new) > REMEMBERED_WORDS:
            self._known = {word: self._known[word] for word in self._again}
            self._again.clear()
        if len(self._known) + len(new) > REMEMBERED_WORDS:
            self._known.clear()
            new = words
        self._remember(new)

    def _remember(self, words: set[str]) -> None:
        known = self._known
        ended = [(word, stem) for word in words if (stem := word.rstrip(SENTENCE_ENDS)) != word and ends_in_letter(stem)]
        whole = words.difference([word for word, _ in ended])
        whole.update([stem for _, stem in ended], [word[len(stem) :] for word, stem in ended])
        self._encode_words(whole.difference(known))
        known.update([(word, known[stem] + known[word[len(stem) :]]) for word, stem in ended])

    def _encode_words(self, words: set[str]) -> None:
        """Many words go to the tokenizer as one text.  Those of letters are told apart by the tokens that end a word;
        others can be several words to it and have a mark between them.  Words that hold the mark go alone."""
        letters = [word for word in words if word.isalpha()]
        others = words.difference(letters)
        alone = [word for word in others if MARK in word]
        for run, encoded in self._encode_runs(letters, " "):
            ids = np.array(encoded.ids, self.kind)
            ends = np.flatnonzero(self._last[ids]) + 1
            if len(ends) == len(run):
                self._split(run, ids, ends[:-1], 0)
            else:  # some letters are taken apart when they are normalised
                alone += run
        for run, encoded in self._encode_runs(list(others.difference(alone)), f" {MARK} "):
            ids = np.array(encoded.ids, self.kind)
            self._split(run, ids, np.flatnonzero(ids == self._mark), 1)
        encoded = self._tokenizer.encode_batch_fast(alone, add_special_tokens=False)
        self._known.update(zip(alone, [np.array(e.ids, self.kind).tobytes() for e in encoded], strict=True))

    def _encode_runs(self, words: list[str], between: str) -> Iterator[tuple[list[str], Encoding]]:
        runs = [words[i : i + RUN_WORDS] for i in range(0, len(words), RUN_WORDS)]
        texts = [between.join(run) for run in runs]
        return zip(runs, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True)

    def _split(self, words: list[str], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        """Remember the ids of ``words``, which end at ``ends``, with ``gap`` other ids after each."""
        data, size = ids.tobytes(), self.kind.itemsize
        starts, ends = [0, *((ends + gap) * size).tolist()], [*(ends * size).tolist(), len(data)]
        self._known.update(zip(words, map(data.__getitem__, map(slice, starts, ends)), strict=True))


@lru_cache(maxsize=1)
def _tools(path: str) -> tuple[WordTokenizer, np.ndarray]:
    tokenizer = WordTokenizer(path)
    return tokenizer, token_points(tokenizer.size)


def curve_order(batches: Iterable[pd.DataFrame], tokenizer_path: str, end_token: int) -> Iterator[pd.DataFrame]:
    """Tokens and curve key of each document."""
    tokenizer, table = _tools(tokenizer_path)
    kind, end = tokenizer.kind, np.array([end_token], tokenizer.kind).tobytes()
    for batch in batches:
        for at in range(0, len(batch), BATCH_TEXTS):
            part = batch.iloc[at : at + BATCH_TEXTS]
            tokens = tokenizer.encode(part["text"])
            points = np.array([table[np.frombuffer(ids, kind)].sum(axis=0) for ids in tokens]).reshape(-1, DIMENSIONS)
            length = np.linalg.norm(points, axis=1, keepdims=True)
            direction = np.divide(points, length, out=np.zeros_like(points), where=length > 0)
            cells = ((direction + 1) / 2 * ((1 << GRID_BITS) - 1)).astype(np.int64)
            yield pd.DataFrame(
                {
                    "doc_id": part["doc_id"],
                    "place": hilbert_key(cells),
                    "n_tokens": [len(ids) // kind.itemsize + 1 for ids in tokens],
                    "tokens": [ids + end for ids in tokens],
                }
            )


def cut_sequences(batches: Iterable[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Pieces of the documents of one partition, laid end to end into sequences of ``size``."""
    sequence, offset = TaskContext.get().partitionId() << 32, 0
    names = ["doc_id", "start", "token_ids", "doc_tokens", "sequence_id", "offset"]
    for batch in batches:
        pieces = []
        for doc_id, n, tokens in zip(batch["doc_id"], batch["n_tokens"], batch["tokens"]):
            tokens = np.frombuffer(tokens, f"<u{len(tokens) // n}").astype("<u4").tobytes()
            start = 0
            while start < n:
                length = min(n - start, size - offset)
                pieces.append((doc_id, start, tokens[4 * start : 4 * (start + length)], n, sequence, offset))
                start, offset = start + length, offset + length
                if offset == size:
                    sequence, offset = sequence + 1, 0
        yield pd.DataFrame(pieces, columns=names)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN
) -> DataFrame:
    """Pieces of ``documents`` (doc_id, text) in sequences of at most ``size`` tokens.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece), ``token_ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` (with the end token that closes each
    document), ``sequence_id`` and ``offset`` in the sequence.  A NULL or empty text is its
    end token; equal texts stand side by side; other columns are ignored."""
    id_type = dict(documents.dtypes)["doc_id"]
    ordered = stored(
        documents.select("doc_id", "text").mapInPandas(
            lambda batches: curve_order(batches, tokenizer_path, end_token),
            f"doc_id {id_type}, place long, n_tokens long, tokens binary",
        )
    )
    return (
        ordered.repartitionByRange("place", "doc_id")
        .sortWithinPartitions("place", "doc_id")
        .mapInPandas(
            lambda batches: cut_sequences(batches, size),
            f"doc_id {id_type}, start long, token_ids binary, doc_tokens long, sequence_id long, offset long",
        )
    )


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Where each piece lies, with a checksum in place of its tokens."""
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pieces of every document in sequences of ``SEQUENCE_TOKENS``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return piece_digests(pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer))
