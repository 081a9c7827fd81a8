"""Token files: encode texts and store their ids in the fewest bits the vocabulary needs.

Documents are ranged by doc_id over tasks, so the files hold one global order.
Each row of a file is a block of whole documents: its ids packed at a fixed
width, the document ids, where each document ends in the block, and where the
block starts among the ids of its task. The tasks' totals then place every
block among all ids. A reader finds a document by block and offset and unpacks only that
block, with a few numpy operations for all of its ids.
"""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adcredit.llm.common import slices

BLOCK_IDS = 1 << 18
CACHED_PIECES = 700_000
#: A space with white space on both sides: byte-level BPE reads such a run as one piece.
SPACE_RUN = re.compile(r" (?<=\s )(?=\s)")
PLAIN = re.compile(r" ?\S+")
#: Marks that never join the letters before them in one id.
MARKS = ".,;:!?*&%$#|)"
CUT = "\x00"
LINES = 64


def width_of(vocabulary: int) -> int:
    """Bits that hold any id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as one string of bits, ``width`` each, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(packed: bytes, width: int, first: int, last: int) -> np.ndarray:
    """The ids from ``first`` up to ``last`` of a packed block."""
    raw = np.frombuffer(packed + bytes(8), np.uint8)
    at = np.arange(first, last, dtype=np.int64) * width
    start, found = at >> 3, np.zeros(last - first, np.uint64)
    for i in range((width + 14) // 8):
        found |= raw[start + i].astype(np.uint64) << np.uint64(8 * i)
    return ((found >> (at & 7).astype(np.uint64)) & np.uint64((1 << width) - 1)).astype("<u4")


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer file; each Python worker keeps the pieces it has seen.

    Byte-level BPE never joins a word with what follows the next space, so a
    text's ids are those of its pieces, cut before each space. Arrow finds the
    distinct pieces of a batch, and only new ones go through the tokenizer.
    Texts with longer runs of white space are encoded whole.
    """

    loaded: dict[str, Encoder] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    @classmethod
    def of(cls, path: str) -> Encoder:
        if path not in cls.loaded:
            cls.loaded[path] = cls(path)
        return cls.loaded[path]

    @cached_property
    def special(self) -> re.Pattern | None:
        names = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        return re.compile("|".join(names)) if names else None

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember their ids.

        Pieces without white space, but for the space they may start with, go
        through the tokenizer as the lines of longer texts: a line break is
        always an id of its own there, and few longer texts cost half as much
        as many short ones.
        """
        plain = [p for p in pieces if PLAIN.fullmatch(p)]
        line_break = self.encode(["\n"])[0][0]
        lines = self.encode(["\n".join(plain[i : i + LINES]) + "\n" for i in range(0, len(plain), LINES)])
        ids = np.fromiter(itertools.chain.from_iterable(lines), np.uint32)
        breaks = np.flatnonzero(ids == line_break)
        self.remember(plain, np.delete(ids, breaks), np.diff(breaks, prepend=-1) - 1)
        known = set(plain)
        others = [p for p in pieces if p not in known]
        found = self.encode(others)
        self.remember(others, np.fromiter(itertools.chain.from_iterable(found), np.uint32), np.array([len(ids) for ids in found], np.int64))

    def remember(self, pieces: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        self.places.update(zip(pieces, range(len(self.places), len(self.places) + len(pieces)), strict=True))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])

    def places_of(self, pieces: np.ndarray) -> np.ndarray:
        """Where the two parts of each distinct piece stand in ``ends``: all up to the last letter, and the marks after it."""
        if len(self.places) > CACHED_PIECES:
            self.forget()
        parts: list[str] = []
        for piece in pieces:
            word = piece.rstrip(MARKS)
            parts += (word, piece[len(word) :]) if word[-1:].isalpha() else (piece, "")
        if new := [p for p in dict.fromkeys(parts) if p not in self.places]:
            self.learn(new)
        return np.fromiter(map(self.places.__getitem__, parts), np.int64, len(parts)).reshape(-1, 2)

    def encode_column(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, ``end`` after each text, and the number of ids of each; null is empty."""
        texts = pc.fill_null(texts, "")
        whole = np.array([bool(SPACE_RUN.search(t) or CUT in t or self.special and self.special.search(t)) for t in texts.to_pylist()], bool)
        if whole.any():
            by_piece = pc.if_else(pa.array(whole), "", texts)
        else:
            by_piece = texts
        split = pc.split_pattern(pc.replace_substring(by_piece, " ", CUT + " "), CUT)
        coded = pc.dictionary_encode(split.flatten())
        places = self.places_of(coded.dictionary.to_numpy(zero_copy_only=False))[coded.indices.to_numpy()].ravel()
        first, sizes = self.ends[places], self.ends[places + 1] - self.ends[places]
        ends = np.cumsum(sizes)
        of_text = np.concatenate([[0], ends[1::2]])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        ids = self.ids[np.repeat(first - ends + sizes, sizes) + np.arange(sizes.sum())]
        counts = np.diff(of_text)
        if whole.any():
            parts = np.split(ids, of_text[1:-1])
            where = np.flatnonzero(whole)
            for i, found in zip(where, self.encode([texts[int(i)].as_py() for i in where]), strict=True):
                parts[i] = np.array(found, np.uint32)
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        return np.insert(ids, np.cumsum(counts), np.uint32(end)), counts + 1


BLOCKS = "part long, first long, n_ids long, width int, doc_ids array<long>, ends array<long>, packed binary"


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end: int = 2, block_ids: int = BLOCK_IDS) -> None:
    """Encode every whole text of ``documents`` (doc_id, text) and write the packed blocks to the new folder ``path``.

    Rows are in ascending doc_id order, null first; rows that share a doc_id
    are ordered by a hash of their text. Every document ends with the id
    ``end``, so null and empty texts have that id alone. A block closes with
    the document that fills it.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = Encoder.of(tokenizer), TaskContext.get().partitionId(), 0
        width = width_of(max(encoder.tokenizer.get_vocab_size(), end + 1))
        docs, ids, counts, held = [], [], [], 0

        def closed() -> pa.RecordBatch:
            everything, ends = np.concatenate(ids), np.cumsum(np.concatenate(counts))
            row = [part, first, len(everything), width, [d for some in docs for d in some], ends, pack(everything, width)]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["part", "first", "n_ids", "width", "doc_ids", "ends", "packed"]
            return pa.record_batch([pa.array([value], kind) for value, kind in zip(row, kinds, strict=True)], names=names)

        for batch in slices(batches, limit=4 << 20):
            some, sizes = encoder.encode_column(batch.column("text"), end)
            docs.append(batch.column("doc_id").to_pylist())
            ids.append(some)
            counts.append(sizes)
            held += len(some)
            if held >= block_ids:
                yield closed()
                docs, ids, counts, first, held = [], [], [], first + held, 0
        if docs:
            yield closed()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, BLOCKS).write.parquet(path)


def token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of token files with ``start``, the number of ids in all blocks before.

    The broadcast totals are one row for each task that wrote the files.
    """
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("part_start"))
    return blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("first"))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: doc_id, start (ids of all documents before), n_tokens and ids_crc32 of each document.

    The checksum covers a document's ids as little-endian unsigned 32-bit
    integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                ends = np.array(row["ends"], np.int64)
                firsts = np.concatenate([[0], ends[:-1]])
                ids = memoryview(unpack(row["packed"], row["width"], 0, row["n_ids"])).cast("B")
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(firsts.tolist(), ends.tolist(), strict=True)]
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(firsts + row["start"]), pa.array(ends - firsts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return token_blocks(spark, path).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
