"""Near-duplicate documents by SimHash: fingerprints, an exact tiled comparison, and groups of linked documents.

A fingerprint has 64 bits; documents whose fingerprints differ in at most
``radius`` bits are linked, and groups are the connected components of links.

Equal fingerprints are merged first, so a group of exact copies costs one row.
Two fingerprints within the radius have one of radius + 1 bit blocks in common
(more blocks than changed bits), and population counts that differ by at most
the radius. Fingerprints are therefore dealt to tasks by block value and by
bands of population counts. A task sorts them into tiles and compares two tiles
with one exclusive-or and bit count, unless their keys or population counts
rule out a link. What leaves a task is a spanning star of each group it found,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.llm.common import stored
from adcredit.llm.components import components

BITS = 64
LOWERED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
TILE = 512
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a whole text.

    Words are runs of non-space characters, A-Z lower-cased; shingles are
    ``shingle`` consecutive words joined by spaces, repeats included, or the
    whole sequence if there are fewer. Without a word it is zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWERED).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    digest, join, n = xxhash.xxh64_intdigest, b" ".join, len(words) - size + 1
    hashes = np.fromiter((digest(join(s), 42) for s in zip(*(words[i:] for i in range(size)), strict=False)), np.uint64, n)
    set_bits = np.zeros(BITS, np.int64)
    for first in range(0, n, CHUNK):
        part = hashes[first : first + CHUNK].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    found = parent[nodes]
    while (parent[found] != found).any():
        found = parent[found]
    return found


def _join(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of each pair of positions; a group's smallest position stays its root."""
    while len(left):
        a, b = _roots(parent, left), _roots(parent, right)
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def linked(keys: np.ndarray, prints: np.ndarray, radius: int, tile: int = TILE) -> np.ndarray:
    """For each fingerprint the position of its group's first member, comparing within equal keys only.

    Fingerprints are sorted by key, then population count.
    """
    counts = np.bitwise_count(prints).astype(np.int64)
    parent = np.arange(len(prints))
    starts = range(0, len(prints), tile)
    for i in starts:
        a = slice(i, min(i + tile, len(prints)))
        for j in range(i, len(prints), tile):
            b = slice(j, min(j + tile, len(prints)))
            if keys[b.start] > keys[a.stop - 1]:
                break
            if keys[a.start] == keys[b.stop - 1] and counts[b.start] - counts[a.stop - 1] > radius:
                break
            near = np.bitwise_count(prints[a, None] ^ prints[None, b]) <= radius
            near &= keys[a, None] == keys[None, b]
            left, right = np.nonzero(near)
            left, right = left + i, right + j
            later = right > left
            _join(parent, left[later], right[later])
    return _roots(parent, parent)


def _whole_keys(batches: Iterator[pa.RecordBatch], least: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted (keys, fingerprints) in pieces of ``least`` rows or more that never part a key."""
    keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        if len(keys) >= least and (cut := int(np.searchsorted(keys, keys[-1]))):
            yield keys[:cut], prints[:cut]
            keys, prints = keys[cut:], prints[cut:]
    if len(keys):
        yield keys, prints


def links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of the one column of ``prints`` within ``radius`` bits."""
    value, blocks = F.col(prints.columns[0]), radius + 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = F.array(
        *(
            F.shiftrightunsigned(F.shiftleft(value, BITS - end), BITS - end + start) * blocks + i
            if end - start < 62
            else value
            for i, (start, end) in enumerate(zip(edges, edges[1:], strict=False))
        )
    )
    count, width = F.bit_count(value), radius + 1
    bands = F.array_distinct(F.array(F.floor(count / width), F.floor((count + radius) / width)))
    dealt = (
        prints.select(value.alias("print"), count.alias("count"), F.explode(block).alias("block"), bands.alias("bands"))
        .select("print", "count", "block", F.explode("bands").alias("band"))
        .select(F.xxhash64("block", "band").alias("key"), "print", "count")
        .repartition("key")
        .sortWithinPartitions("key", "count")
        .select("key", "print")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in _whole_keys(batches):
            first = linked(keys, values, radius)
            member = np.flatnonzero(first != np.arange(len(first)))
            yield pa.record_batch([pa.array(values[member].view(np.int64)), pa.array(values[first[member]].view(np.int64))], names=["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``documents`` has doc_id and text. Returns doc_id, fingerprint (long) and
    component_id, the smallest doc_id of the group. Null, empty and blank texts
    share fingerprint zero and are linked like any other; repeated rows fall in
    one group; a null doc_id keeps its row but names no group unless the group
    has no other id.
    """
    prints = stored(documents.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = stored(components(links(distinct.select("fingerprint"), radius)), "groups")
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"])
    names = named.groupBy("component").agg(F.min("first_id").alias("group_id"))
    of_linked = named.join(names, "component").select("fingerprint", "group_id")
    of_all = distinct.join(of_linked, "fingerprint", "left").select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(of_all, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays, all columns kept.

    Rows that repeat a doc_id count as one document, of which one row stays;
    rows without an id stay once for each different text.
    """
    groups = near_duplicates(documents, shingle, radius)
    key = ["identity", "unnamed"]
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("identity"), F.lit(False).alias("unnamed")).distinct()
    rows = documents.select(
        F.struct("*").alias("row"),
        F.coalesce("doc_id", F.xxhash64("text")).alias("identity"),
        F.isnull("doc_id").alias("unnamed"),
    )
    kept = rows.join(copies, key, "left_anti")
    return kept.groupBy(*key).agg(F.min_by("row", F.xxhash64("row.text")).alias("row")).select("row.*")
