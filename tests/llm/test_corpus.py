"""Near duplicates, repeated lines, decontamination, mixing, token files and the whole pipeline."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from texts import words
from tokenizers import Tokenizer

import corpus_pipeline
from adcredit.llm import decontaminate, mixing, simhash, token_files
from adcredit.llm.components import components
from adcredit.llm.queries import tokenizer_path
from adcredit.sources.storage import scratch_dir


def _groups(nodes, links):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    edges = [(rng.randint(0, 150), rng.randint(0, 150)) for _ in range(90)] + [(i, i + 1) for i in range(200, 240)]
    found = components(spark.createDataFrame([*edges, (None, 3)], "a long, b long")).collect()
    truth = _groups({n for e in edges for n in e}, edges)
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert {r["node"]: r["component"] for r in found} == {n: truth[n] for n in linked}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def _plain_fingerprint(text):
    parts = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(parts[i : i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, sf01):
    table = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    texts = {r["doc_id"]: r["text"] for r in table.collect()}
    prints = {i: _plain_fingerprint(t) for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    truth = _groups(prints, links)
    found = simhash.near_duplicates(table).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in found} == {i: (prints[i], truth[i]) for i in prints}


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_links_connect_all_fingerprints_within_the_radius(spark, radius):
    rng = random.Random(radius)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for value in list(prints):  # chains of near values, some beyond the radius
        for _ in range(8):
            for bit in rng.sample(range(64), rng.randint(1, radius + 1)):
                value ^= 1 << bit
            prints.add(value)
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    found = [(r["a"] % 2**64, r["b"] % 2**64) for r in simhash.links(spark.createDataFrame(signed, "p long"), radius).collect()]
    near = [(a, b) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= radius]
    assert _groups(prints, found) == _groups(prints, near)


def test_tiles_keep_links_across_their_borders():
    prints = np.sort(np.arange(300, dtype=np.uint64) % np.uint64(8))
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    assert (simhash.linked(np.zeros(300, np.int64), prints[order], 1, tile=7) == 0).all()


def test_one_of_each_group_stays(odd_documents, no_documents):
    kept = simhash.keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert sorted(i for i in ids if i) == [1, 3, 6, 7, 8] and ids.count(None) == 2
    assert simhash.keep_one_of_each(no_documents).count() == 0


def _edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_passages_are_found_wherever_they_stand(spark):
    items = [(i, words(n, 1000 + i)) for i, n in enumerate([3, 5, 12, 17, 18, 26, 27, 40, 49, 70, 120])] + [(50, None), (51, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents, expected = [], set()
    for i, text in items[1:-2]:
        for shift in range(7):
            doc = 100 * i + shift
            documents.append((doc, f"{words(30 + shift, 50_000 + doc)}\n{text.upper().replace(' ', ', ')}. {words(25, 60_000 + doc)}"))
            expected.add((doc, i))
        if len(text.split()) >= 49:  # one word changed in the middle
            changed = text.split()
            changed[len(changed) // 2] = "changed"
            documents.append((100 * i + 50, f"{words(41, 70_000 + i)} {' '.join(changed)} {words(9, 80_000 + i)}"))
            expected.add((100 * i + 50, i))
    documents += [(9000 + i, words(300, 90_000 + i)) for i in range(50)]
    table = spark.createDataFrame(documents, "doc_id long, text string")
    found = decontaminate.find_passages(table, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    assert all(r["first_word"] == 30 + r["doc_id"] % 100 for r in found if r["doc_id"] % 100 < 7)
    clean = decontaminate.without_passages(table, benchmark)
    assert sorted(r["doc_id"] for r in clean.collect()) == [9000 + i for i in range(50)]


def test_passages_cut_off_by_the_text_are_found():
    items = [words(n, 2000 + n) for n in range(12, 60)]
    benchmark = decontaminate.Benchmark(list(range(len(items))), items)
    texts, expected = [], set()
    for i, item in enumerate(items):
        parts, cut = item.split(), (len(item.split()) - 4) // 5
        for other in range(60, 73):
            rest = words(other, 3000 + 100 * i + other)
            for text in (f"{' '.join(parts[cut:])} {rest}", f"{rest} {' '.join(parts[: len(parts) - cut])}"):
                expected.add((len(texts), i))
                texts.append(text)
    assert {(text, item) for text, item, _, _ in benchmark.find(pa.array(texts), 3, 0.8)} >= expected


def test_decontamination_of_odd_and_empty_tables(odd_documents, no_documents):
    items = odd_documents.selectExpr("doc_id as item_id", "text").where("item_id = 1 or text is null")
    kept = decontaminate.without_passages(odd_documents, items)
    assert kept.columns == odd_documents.columns and kept.count() == odd_documents.count() - 2
    assert decontaminate.without_passages(odd_documents, items.limit(0)).count() == odd_documents.count()
    assert decontaminate.without_passages(no_documents, items).count() == 0


def _targets(sizes, weights, share, most):
    """Share out by weight, fix sources above their limit, and share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, left = {}, share * sum(sizes.values())
    while True:
        open_ones = [s for s in names if s not in fixed]
        level = left / max(1e-9, sum(weight[s] for s in open_ones))
        over = [s for s in open_ones if level * weight[s] > most * sizes[s]]
        if not over:
            return fixed | {s: level * weight[s] for s in open_ones}
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


def test_mix_meets_targets_exactly(spark):
    rng = random.Random(2)
    rows = [(i, words(rng.randint(0, 90), i), rng.choice(["b", "a", "Z", "é", None, "b", "b"])) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mixed_sizes(mixing.document_sizes(table)).collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    targets = _targets(sizes, (3, 1, 2), 1.5, 2)
    for source in sizes:
        mine = [r for r in found if r["source"] == source]
        assert mine[0]["target"] == pytest.approx(targets[source])
        assert sum(r["taken"] for r in mine) == round(targets[source])
    assert all(r["taken"] <= 2 * r["size"] for r in found) and len(found) == len(rows)
    mixed = mixing.mix(table.withColumn("n_chars", F.length("text").cast("long"))).collect()
    assert sum(len(r["text"].split()) for r in mixed) == sum(r["taken"] for r in found)
    assert all(r["n_chars"] == len(r["text"]) for r in mixed)
    texts = {i: text for i, text, _ in rows}
    assert all(texts[r["doc_id"]].startswith(r["text"]) for r in mixed)


def test_mix_of_odd_and_empty_tables(odd_documents, no_documents):
    mixed = mixing.mix(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert {r["doc_id"] for r in mixed.select("doc_id").collect()} <= {1, 2, 6, 7, 8, None}
    assert mixing.mix(no_documents).count() == 0


def test_packing_round_trip():
    rng = np.random.default_rng(1)
    for width in range(1, 33):
        ids = rng.integers(0, 2**width, 1000, dtype=np.uint64)
        packed = token_files.pack(ids, width)
        assert len(packed) == -(-1000 * width // 8)
        assert (token_files.unpack(packed, width, 13, 990) == ids[13:990]).all()


def test_token_files_round_trip(spark, odd_documents):
    strange = ["a  b   c\n\n d \n e\t f", "x <|endoftext|> y", "a\x00b c", "  lead", "trail  ", "\n", "é ü \u3000 x", "don't it's", " \n \n", "\x1c x \x1c", "a" * 3000]
    texts = [(20 + i, t) for i, t in enumerate(strange)] + [(5 - i, words(40, i)) for i in range(4)] + [(99, None), (98, "")]
    path = scratch_dir(spark, "test-token-files")
    token_files.write_token_files(spark.createDataFrame(texts, "doc_id long, text string").repartition(3), path, tokenizer_path(), block_ids=100)
    tokenizer, start = Tokenizer.from_file(tokenizer_path()), 0
    found = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in token_files.token_index(spark, path).collect()}
    for doc_id, text in sorted(texts, key=lambda row: row[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert found.pop(doc_id) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found
    path = scratch_dir(spark, "test-token-files")
    token_files.write_token_files(odd_documents, path, tokenizer_path())
    assert token_files.token_index(spark, path).count() == odd_documents.count()


def test_pipeline_keeps_clean_documents_once(spark, tmp_path, no_documents):
    passage = words(30, 777)
    clean = [(i, words(60 + i, i) + ".", "xx", f"s{i % 2}", 1) for i in range(40)]
    copies = [(100 + i, clean[i][1], "xx", "s0", 1) for i in range(5)]
    junk = [(200 + i, "*** | " * 40, "xx", "s1", 1) for i in range(3)]
    leaks = [(300, f"{words(50, 300)} {passage} {words(50, 301)}.", "xx", "s1", 1)]
    spark.createDataFrame(clean + copies + junk + leaks, no_documents.schema).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    docs = spark.read.parquet(os.path.join(tmp_path, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == no_documents.columns, name
    assert sorted(r["doc_id"] for r in docs.collect()) == list(range(40))
    index = corpus_pipeline.run(spark, str(tmp_path))
    assert 30 <= index.count() <= 80 and index.agg(F.min("start")).first()[0] == 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, odd_documents, no_documents, sf01, stage):
    stage(spark, odd_documents, sf01).collect()
    assert stage(spark, no_documents, sf01).count() == 0
