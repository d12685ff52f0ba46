"""Token ids in compact binary files, for training jobs that read them at random.

A file is a series of blocks.  Each block holds the ids of some consecutive
documents, every id in the fewest bits that the vocabulary needs:

    magic "TOKB", then bits, documents, tokens and packed bytes as four unsigned 64-bit numbers
    document ids    one signed 64-bit number each
    starts          documents + 1 unsigned 64-bit numbers: each document's first token within the block
    packed ids      bit i * bits of the packed bytes begins id i, lowest bit first
    one line feed

All numbers are little-endian.  Since every id has the same width, any range
of ids is found by arithmetic and unpacked with a few numpy operations.

Spark's own text writer writes the files (a block is a "line"), so they reach
any file system that Spark reaches, and lost executors leave no partial files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeline.llm.bpe import _PIECES, Remembered, byte_letters, split_words, vocabulary_path
from storeline.llm.tables import read
from storeline.session import cut_lineage, run_dir

MAGIC = b"TOKB"
HEAD = len(MAGIC) + 4 * 8
#: Ids after which a block ends; a longer document fills a block of its own.
BLOCK_TOKENS = 1 << 20
#: Blocks after which a file ends.
FILE_BLOCKS = 32
#: Appended to every document.
END_ID = 1


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids, each in ``bits`` bits, lowest bit first."""
    out = [np.packbits((part[:, None] >> np.arange(bits, dtype=np.uint32) & 1).astype(np.uint8), bitorder="little") for part in np.split(ids, range(1 << 16, len(ids), 1 << 16))]
    return b"".join(x.tobytes() for x in out)


def unpack(packed: np.ndarray, bits: int, first: int, count: int) -> np.ndarray:
    """Ids ``first`` to ``first + count`` of the packed bytes."""
    bit = np.arange(first, first + count, dtype=np.int64) * bits
    byte, out = bit >> 3, np.zeros(count, np.uint64)
    for k in range((bits + 14) // 8):
        out |= packed[np.minimum(byte + k, len(packed) - 1)].astype(np.uint64) << np.uint64(8 * k)
    return (out >> (bit & 7).astype(np.uint64) & np.uint64((1 << bits) - 1)).astype(np.uint32)


def to_block(doc_ids: list[int], ids: list[bytes], bits: int) -> bytes:
    """One block from documents' ids, given as little-endian 32-bit numbers."""
    packed = pack(np.frombuffer(b"".join(ids), "<u4"), bits)
    starts = np.cumsum([0, *(len(x) // 4 for x in ids)])
    head = np.array([bits, len(ids), starts[-1], len(packed)], "<u8")
    return b"".join([MAGIC, head.tobytes(), np.array(doc_ids, "<i8").tobytes(), starts.astype("<u8").tobytes(), packed])


class Block:
    """A block within the bytes of a file; ``end`` is where the next one begins."""

    def __init__(self, content: bytes, at: int = 0):
        if content[at : at + len(MAGIC)] != MAGIC:
            raise ValueError(f"no token block at byte {at}")
        self.bits, n, self.tokens, size = np.frombuffer(content, "<u8", 4, at + len(MAGIC)).tolist()
        self.doc_ids = np.frombuffer(content, "<i8", n, at + HEAD)
        self.starts = np.frombuffer(content, "<u8", n + 1, at + HEAD + 8 * n).astype(np.int64)
        self.packed = np.frombuffer(content, np.uint8, size, at + HEAD + 8 * (2 * n + 1))
        self.end = at + HEAD + 8 * (2 * n + 1) + size + 1

    def document(self, k: int) -> np.ndarray:
        """The ids of the block's k-th document."""
        return unpack(self.packed, self.bits, int(self.starts[k]), int(self.starts[k + 1] - self.starts[k]))


def blocks(content: bytes) -> Iterator[Block]:
    """The blocks of a file."""
    at = 0
    while at < len(content):
        yield (block := Block(content, at))
        at = block.end


class LibraryEncoder:
    """Ids from the ``tokenizers`` library, asked once for each word that a worker meets.

    Words never share a token, so a text's ids are its words' ids in order.
    The pieces of a word in Latin-1 letters go straight to the library's merge
    model; any other word takes the library's whole way.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.bits = (self.tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length()
        self.letters = dict(enumerate(byte_letters()))
        self.words = Remembered(self._word, 400_000)
        self.pieces = Remembered(self._piece, 400_000)

    def _piece(self, piece: str) -> bytes:
        return np.array([t.id for t in self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))], "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if "<|" not in word and max(word) <= "\xff":
            return b"".join(map(self.pieces.__getitem__, _PIECES.findall(word.lower())))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, split_words(text)))


_ENCODERS: dict[str, LibraryEncoder] = {}


def library_encoder(path: str) -> LibraryEncoder:
    """This process's encoder for a vocabulary file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = LibraryEncoder(path)
    return _ENCODERS[path]


def write_token_files(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Encode ``docs`` (doc_id, text), append the end id to each, and write token files in ascending doc_id order.

    A null text counts as empty.  Rows without a doc_id are left out, as the
    order has no place for them; repeated rows are written repeatedly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_ID], "<u4").tobytes()
        doc_ids, ids, size, bits = [], [], 0, 0
        for batch in batches:
            e = library_encoder(vocabulary)
            bits = e.bits
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                ids.append(e.encode(text.as_py() or "") + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield pa.record_batch([pa.array([to_block(doc_ids, ids, bits)], pa.binary())], ["block"])
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield pa.record_batch([pa.array([to_block(doc_ids, ids, bits)], pa.binary())], ["block"])

    ordered = docs.select("doc_id", "text").where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "block binary").select(F.col("block").cast("string")).write.option("maxRecordsPerFile", FILE_BLOCKS).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32, file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                before = 0
                for block in blocks(content.as_py()):
                    crc = [zlib.crc32(block.document(k).astype("<u4").tobytes()) for k in range(len(block.doc_ids))]
                    yield pa.record_batch(
                        [pa.array(block.doc_ids), pa.array(block.starts[:-1] + before), pa.array(np.diff(block.starts)), pa.array(crc, pa.int64()), pa.array([name] * len(crc), pa.string())],
                        ["doc_id", "start", "n_tokens", "ids_crc32", "file"],
                    )
                    before += block.tokens

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    docs = cut_lineage(files.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long, file string"))
    # A row per file: few, and in the order of the documents.
    totals = docs.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.min("start").alias("first"), F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return docs.join(totals, "file").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "file")


def packed_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of all documents and read them back, document by document."""
    path = run_dir(spark, "token-files")
    write_token_files(read(spark, root, "documents"), path, vocabulary_path())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
