"""Benchmark decontamination: find benchmark passages, near copies included, anywhere in long documents.

Windows of words slide over every document, sized for the benchmark's items,
and each gets a SimHash of its word shingles. Items are fingerprinted at every
offset, so a document's windows need not line up with them. Fingerprints within
the radius share one of radius + 1 bit blocks, and tables indexed by block find
all of them. Candidates are then verified on the words themselves, by the exact
weighted similarity of their shingles.

A window is shorter than the items of its class by as much as an edit can spoil:
any passage similar enough to pass the verification holds an unchanged run of
words with at least as many places for a window as a hop has words, also where
the text starts or ends within it, and so a window with the very fingerprint of
its item. Windows start anew in each document. The radius also finds windows with an edit inside.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.llm.common import slices
from adcredit.llm.licenses import TO_WORDS

SHINGLE = 5
#: For items of at least so many words: the words of a window, and the words from one window to the next.
CLASSES = ((27, 19, 4), (18, 14, 3), (12, 10, 2), (SHINGLE, SHINGLE, 1))
BLOCK_BITS = 16
INDEX_BYTES = 32 << 20
PRIME = np.uint64(0x9E3779B97F4A7C15)
TABLE = np.frombuffer(TO_WORDS, np.uint8)


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts in a row: their bytes, their bounds in them, a 64-bit code and the text of each.

    Words are runs of letters and digits, A-Z lower-cased; other ASCII
    characters part them. Null texts have none.
    """

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        parted = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ").cast(pa.binary())
        offsets = np.frombuffer(parted.buffers()[1], np.int32)[parted.offset : parted.offset + len(parted) + 1].astype(np.int64)
        raw = TABLE[np.frombuffer(parted.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
        solid = np.concatenate([[False], raw != 32, [False]])
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return cls(raw, starts, ends, np.zeros(0, np.uint64), starts)
        in_word = np.arange(len(raw)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(raw)]])))
        powers = np.cumprod(np.full(int((ends - starts).max()) + 1, PRIME))
        values = np.where(solid[1:-1], powers[np.minimum(in_word, len(powers) - 1)] * (raw + np.uint64(1)), np.uint64(0))
        codes = _mixed(np.add.reduceat(values, starts))
        return cls(raw, starts, ends, codes, np.searchsorted(offsets - offsets[0], starts, side="right") - 1)

    def some(self, first: int, last: int) -> list[bytes]:
        return [self.raw[a:b].tobytes() for a, b in zip(self.starts[first:last], self.ends[first:last], strict=True)]


def window_prints(codes: np.ndarray, windows: list[tuple[int, np.ndarray]], chunk: int = 1 << 14) -> list[np.ndarray]:
    """SimHash of the shingles of every window: for each (words in a window, ascending first words) one array.

    The bits of 1, 2, 4 ... shingles in a row are summed by doubling; a window
    takes the sums that make up its number of shingles.
    """
    prints = [np.empty(len(at), np.uint64) for _, at in windows]
    longest = max((window for window, _ in windows), default=SHINGLE)
    for low in range(0, len(codes), chunk):
        part = codes[low : low + chunk + longest - 1]
        hashes = np.zeros(max(0, len(part) - SHINGLE + 1), np.uint64)
        for i in range(SHINGLE):
            hashes = hashes * PRIME + part[i : i + len(hashes)]
        sums = [np.unpackbits(_mixed(hashes).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")]
        while 2 << len(sums) - 1 <= longest - SHINGLE + 1:
            have = 1 << len(sums) - 1
            sums.append(sums[-1][:-have] + sums[-1][have:])
        for (window, at), found in zip(windows, prints, strict=True):
            first, last = np.searchsorted(at, [low, low + chunk])
            begin, votes = at[first:last] - low, np.zeros((last - first, 64), np.uint8)
            for power, some in enumerate(sums):
                if (window - SHINGLE + 1) >> power & 1:
                    votes += some[begin]
                    begin = begin + (1 << power)
            found[first:last] = np.packbits(votes > (window - SHINGLE + 1) // 2, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return prints


@dataclass
class ItemClass:
    """Fingerprints of all items of one size class at every offset, with a table for each bit block."""

    window: int
    hop: int
    prints: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    def __post_init__(self) -> None:
        self.blocks = []
        for shift in range(0, 64, BLOCK_BITS):
            values = self.block(self.prints, shift)
            order = np.argsort(values, kind="stable")
            self.blocks.append((shift, order, np.searchsorted(values[order], np.arange((1 << BLOCK_BITS) + 1))))

    @staticmethod
    def block(prints: np.ndarray, shift: int) -> np.ndarray:
        return ((prints >> np.uint64(shift)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)

    def near(self, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (place in ``prints``, own fingerprint) within ``radius`` bits, which must be below the number of blocks."""
        places, entries = [], []
        for shift, order, begins in self.blocks:
            values = self.block(prints, shift)
            counts = begins[values + 1] - begins[values]
            place = np.repeat(np.arange(len(prints)), counts)
            entry = order[np.repeat(begins[values] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
            close = np.bitwise_count(prints[place] ^ self.prints[entry]) <= radius
            places.append(place[close])
            entries.append(entry[close])
        return np.concatenate(places), np.concatenate(entries)


def similarity(a: list[bytes], b: list[bytes]) -> float:
    """Weighted Jaccard similarity of the shingles of two word lists; a shingle weighs as often as it occurs."""
    one, two = (Counter(zip(*(w[i:] for i in range(SHINGLE)), strict=False)) for w in (a, b))
    return (one & two).total() / max(1, (one | two).total())


class Benchmark:
    """The searchable items of a benchmark."""

    def __init__(self, ids: list, texts: list[str | None]):
        words = Words.of(pa.array(texts, pa.string()))
        firsts = np.searchsorted(words.text, np.arange(len(texts) + 1))
        self.ids, self.items, self.classes = ids, [words.some(a, b) for a, b in zip(firsts, firsts[1:], strict=False)], []
        sizes, most = np.diff(firsts), np.inf
        for least, window, hop in CLASSES:
            chosen = np.flatnonzero((sizes >= least) & (sizes < most))
            most = least
            if len(chosen):
                counts = sizes[chosen] - window + 1
                offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                at = np.repeat(firsts[chosen], counts) + offsets
                self.classes.append(ItemClass(window, hop, window_prints(words.codes, [(window, at)])[0], np.repeat(chosen, counts), offsets))

    def find(self, texts: pa.Array, radius: int, least: float) -> list[tuple[int, int, int, float]]:
        """(text, item, first word, similarity) of the best place of every item in every text that holds it."""
        words = Words.of(texts)
        firsts = np.searchsorted(words.text, np.arange(len(texts) + 1))
        candidates: set[tuple[int, int, int]] = set()
        windows = []
        for kind in self.classes:
            counts = np.maximum(0, (np.diff(firsts) - kind.window) // kind.hop + 1)
            places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            windows.append((kind.window, np.repeat(firsts[:-1], counts) + places * kind.hop))
        for kind, (_, at), prints in zip(self.classes, windows, window_prints(words.codes, windows), strict=True):
            place, entry = kind.near(prints, radius)
            begin = at[place] - kind.offsets[entry]
            candidates.update(zip(words.text[at[place]].tolist(), kind.items[entry].tolist(), begin.tolist(), strict=True))
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for text, item, begin in sorted(candidates):
            wanted = self.items[item]
            if best.get((text, item), (0,))[0] == 1:
                continue
            for first in (begin, begin - 1, begin + 1, begin - 2, begin + 2):
                low, high = max(first, firsts[text]), min(first + len(wanted), firsts[text + 1])
                found = similarity(words.some(low, high), wanted)
                if found >= least and found > best.get((text, item), (0,))[0]:
                    best[text, item] = (found, int(low - firsts[text]))
                if found == 1:
                    break
        return [(text, item, first, found) for (text, item), (found, first) in best.items()]


def find_passages(documents: DataFrame, benchmark: DataFrame, radius: int = 3, least: float = 0.8) -> DataFrame:
    """The benchmark items that occur in each document: doc_id, item_id, first_word and similarity of the best place.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text. The
    benchmark is searched in parts of at most INDEX_BYTES of text, each sent to
    all tasks, so its size has no limit. Null and empty texts match nothing, nor
    do items of fewer than SHINGLE words. Rows that repeat are all reported.
    """
    spark = documents.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // INDEX_BYTES) or 1
    kinds = [table.schema[name].dataType for table, name in ((documents, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0].simpleString()}, item_id {kinds[1].simpleString()}, first_word long, similarity double"
    found = None
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(Benchmark([r["item_id"] for r in rows], [r["text"] for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            id_type = pa.array(items.ids).type if items.ids else pa.int64()
            for batch in slices(batches, limit=2 << 20):
                matches = items.find(batch.column("text"), radius, least)
                text, item, first, score = zip(*matches, strict=True) if matches else ((), (), (), ())
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(pa.array(text, pa.int64())),
                        pa.array([items.ids[i] for i in item], id_type),
                        pa.array(first, pa.int64()),
                        pa.array(score, pa.float64()),
                    ],
                    names=["doc_id", "item_id", "first_word", "similarity"],
                )

        one = documents.select("doc_id", "text").mapInArrow(search, schema)
        found = one if found is None else found.union(one)
    return found


def without_passages(documents: DataFrame, benchmark: DataFrame, radius: int = 3, least: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns. Rows without a doc_id stay."""
    leaks = find_passages(documents, benchmark, radius, least).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(documents.columns)
