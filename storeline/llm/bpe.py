"""Byte-pair encoding and decoding of whole documents.

A text is cut at white space, each word into pieces (letters, single digits,
runs of other characters), and each piece is merged on its own.  Words repeat
a lot, so every Python worker remembers the ids of words it has met; the
memory is bounded and only saves time.

A short piece keeps its parts and the merge rank of each adjacent pair in two
plain lists: take the lowest rank, drop that boundary, look up the two ranks
beside it, repeat.  Very long pieces use a heap for the same order of merges,
as repeated scans would take quadratic time.

Python's Unicode tables do not know the newest characters.  Words that hold
one are cut by the tokenizers library, which has tables of its own.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from storeline.llm.tables import pass_few_texts, read

VOCABULARY = "word_bpe_49k.json"
#: Words, and pieces of them, that a worker remembers before it starts afresh.
REMEMBERED = 200_000
REMEMBERED_PIECES = 100_000
#: Pieces with more parts than this are merged with a heap.
SHORT = 200
NO_MERGE = 1 << 62

_WHITE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def split_words(text: str) -> list[str]:
    """The text's words.  ``str.split`` also cuts at four control characters that are not white space."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return [w for w in _WHITE.split(text) if w]
    return text.split()


def lower(text: str) -> str:
    """Lower case letter by letter: a final capital sigma gets no form of its own."""
    return text.replace("Σ", "σ").lower()


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable ones for themselves, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Remembered(dict):
    """Values by key, made on first use; all are forgotten when they become too many."""

    def __init__(self, make: Callable, most: int = REMEMBERED):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        value = self.make(key)
        if len(self) >= self.most:
            self.clear()
        self[key] = value
        return value


class BytePairEncoder:
    """Encodes and decodes with a vocabulary file of the ``tokenizers`` format: byte letters, word ends marked."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*vocabulary.values(), *self.special.values()])
        self.tokens = [""] * self.size
        for token, i in (vocabulary | self.special).items():
            self.tokens[i] = token
        letters = byte_letters()
        self.byte_of = {c: b for b, c in enumerate(letters)}
        self.library = Tokenizer.from_file(path)
        self.inner = [vocabulary[c] for c in letters]
        self.final = [vocabulary[c + suffix] for c in letters]
        self.merges = {}
        for rank, (a, b) in enumerate(model["merges"]):
            self.merges[vocabulary[a] * self.size + vocabulary[b]] = (rank, vocabulary[a + b])
        self.ranks = {pair: rank for pair, (rank, _) in self.merges.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = Remembered(self._word)
        self.pieces = Remembered(self._piece, REMEMBERED_PIECES)

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        ids = [self.inner[b] for b in piece]
        ids[-1] = self.final[piece[-1]]
        if len(ids) > SHORT:
            return self._merge_long(ids)
        size, rank_of, merged = self.size, self.ranks.get, self.merges
        ranks = [rank_of(a * size + b, NO_MERGE) for a, b in zip(ids, ids[1:])]
        while ranks and (least := min(ranks)) < NO_MERGE:
            i = ranks.index(least)
            ids[i] = merged[ids[i] * size + ids[i + 1]][1]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(ids[i - 1] * size + ids[i], NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank_of(ids[i] * size + ids[i + 1], NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                pair = ids[i] * self.size + ids[after[i]]
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], i, pair))

        for i in range(len(ids)):
            offer(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j < 0 or ids[i] * self.size + ids[j] != pair:
                continue  # one of the two has been merged since
            ids[i], ids[j] = self.merges[pair][1], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [i for i in ids if i >= 0]

    def _piece(self, piece: str) -> bytes:
        return np.array(self.merge(piece.encode()), "<u4").tobytes()

    def _new_characters(self, part: str) -> list[bytes]:
        """The ids of a part with characters that Python does not know."""
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
        return [np.array(self.merge(bytes(map(self.byte_of.__getitem__, piece))), "<u4").tobytes() for piece, _ in pieces]

    def _word(self, word: str) -> bytes:
        out = []
        for k, part in enumerate(self.special_pattern.split(word) if self.special_pattern else [word]):
            if k % 2:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            elif not part.isascii() and any(unicodedata.category(c) == "Cn" for c in part):
                out += self._new_characters(part)
            else:
                pieces = _PIECES.findall(lower(unicodedata.normalize("NFC", part)))
                # A piece that is all of a word is remembered with the word.
                out += map(self.pieces.__getitem__ if len(pieces) > 1 else self._piece, pieces)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, split_words(text)))

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own texts joined by single blanks, as the vocabulary file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


_ENCODERS: dict[str, BytePairEncoder] = {}


def encoder(path: str) -> BytePairEncoder:
    """This process's encoder for a vocabulary file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = BytePairEncoder(path)
    return _ENCODERS[path]


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` (doc_id, text) -> doc_id, n_tokens, ids: the ids as little-endian unsigned 32-bit numbers.

    A null text counts as empty and has no ids.  Other columns are ignored;
    repeated rows give repeated results, and null ids pass through.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            e = encoder(vocabulary)
            ids = [e.encode(t.as_py() or "") for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    pass_few_texts(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both: doc_id, n_tokens, ids_sha256, decoded_sha256.

    Nulls, repeated rows and extra columns are treated as in ``encode_documents``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            e, rows = encoder(vocabulary), []
            for t in batch.column(1):
                ids = e.encode(t.as_py() or "")
                decoded = e.decode(np.frombuffer(ids, "<u4")).encode()
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            n, a, b = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    pass_few_texts(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the ids and the decoded text of every document."""
    return round_trip_digests(read(spark, root, "documents"), vocabulary_path())
