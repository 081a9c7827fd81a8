"""Word class model, filter interaction audit and fill-in-the-middle, each against a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import words

from adcredit.llm import class_model, fill_in_middle, filter_audit, queries

WORD = r"[^\x20\x09-\x0D]+"


def _tokens(text):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    return [*re.findall(WORD, (text or "").translate(lower)), class_model.END]


def _save(table, folder, name):
    table.write.parquet(f"{folder}/{name}.parquet")


def test_word_counts_decide_the_base_score_and_classes_beat_it(spark, tmp_path):
    rng = random.Random(1)
    # Made-up grammar: a word of one kind is always followed by one of the next.
    kinds = [[f"{kind}{i}" for i in range(30)] for kind in ("ka", "lu", "mo")]
    texts = [(i, "  ".join(rng.choice(kinds[n % 3]).upper() for n in range(rng.randint(0, 90)))) for i in range(300)]
    texts += [(300, None), (301, ""), (302, "never Übung\x00 seen\tseen"), (303, "x" * 200_000)]
    _save(spark.createDataFrame(texts, "doc_id long, text string"), tmp_path, "documents")
    learned = [i % 10 > 0 for i in (zlib.crc32(str(i).encode()) for i, _ in texts)]
    counts = Counter(t for (_, text), taken in zip(texts, learned, strict=True) if taken for t in _tokens(text))
    total = sum(counts.values())
    rows = {r["doc_id"]: r for r in queries.text_likelihoods(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for (i, text), taken in zip(texts, learned, strict=True):
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in _tokens(text))
        row = rows[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (not taken, len(_tokens(text)), total)
        assert row["n_known"] == sum(counts[t] > 0 for t in _tokens(text))
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    held = [r for r in rows.values() if r["held_out"]]
    # Knowing the kind of the last word leaves a third of the words to choose from.
    assert sum(r["score"] - r["base_score"] for r in held) > 0.8 * math.log10(3) * sum(r["n_tokens"] - 1 for r in held)


def test_rare_words_are_looked_up_like_common_ones(spark):
    texts = spark.createDataFrame([(i, words(200, i) + " odd" * (i % 2)) for i in range(40)], "doc_id long, text string")
    texts = texts.withColumn("held_out", F.col("doc_id") % 4 == 0)
    counts = class_model.count_words(texts)
    results = []
    for common in (1_000_000, 30):
        model = class_model.fit(texts, counts, k=5, common=common, clustered=20)
        results.append({r["doc_id"]: r for r in class_model.score(texts, counts, model).collect()})
    assert len(results[0]) == 40
    for i, row in results[0].items():
        assert row["n_known"] == results[1][i]["n_known"]
        assert row["score"] == pytest.approx(results[1][i]["score"]) and row["base_score"] == pytest.approx(results[1][i]["base_score"])


def test_chances_of_all_words_add_up_to_one(spark):
    texts = spark.createDataFrame([(i, words(60, i)) for i in range(20)], "doc_id long, text string").withColumn("held_out", F.lit(False))
    counts = class_model.count_words(texts)
    model = class_model.fit(texts, counts, k=6)
    known = counts.toArrow()
    group = model.classes[model.items.of(known["word"].combine_chunks())[1]]
    within = np.bincount(group, known["trained"].to_numpy() + class_model.ADDED, 6) + class_model.ADDED
    assert np.allclose((10**model.after).sum(axis=1), 1) and np.allclose(within / 10**model.divisor, 1)


def test_exchange_picks_the_class_with_the_highest_likelihood():
    rng, k = np.random.default_rng(0), 4
    pairs = rng.poisson(3, (25, 25)).astype(np.float32)

    def likelihood(classes):
        follows = np.zeros((k, k))
        np.add.at(follows, (classes[:, None].repeat(25, 1), classes[None].repeat(25, 0)), pairs)
        total = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return total(follows) - total(follows.sum(axis=0)) - total(follows.sum(axis=1))

    classes, follows = class_model.exchange(pairs, k, 50)
    assert classes[0] == 0 and follows.sum() == pytest.approx(pairs.sum())
    for item in range(1, 25):
        for other in range(1, k):
            moved = classes.copy()
            moved[item] = other
            assert likelihood(moved) <= likelihood(classes) + 1e-3


def test_model_of_odd_and_empty_tables(spark, odd_documents, no_documents):
    for table, rows in ((odd_documents, 11), (no_documents, 0)):
        table = table.withColumn("held_out", class_model.held_out(F.col("doc_id")))
        counts = class_model.count_words(table)
        found = class_model.score(table, counts, class_model.fit(table, counts)).collect()
        assert len(found) == rows and all(r["score"] <= 0 for r in found)
        assert sorted(r["n_tokens"] for r in found)[:3] == [1, 1, 1][:rows]


def _fails(texts):
    firsts = {}
    for i, text, _ in texts:
        firsts[text or ""] = min(i, firsts.get(text or "", i))
    for i, text, part in texts:
        found, text = re.findall(WORD, text or ""), text or ""
        limits = {
            "A": len(found) < 50,
            "B": 100 * len(set(found)) < 65 * len(found),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text),
            "E": firsts[text] < i,
        }
        yield i, part or "", {letter for letter, fails in limits.items() if fails}


def test_every_order_of_filters_matches_a_plain_run(spark, tmp_path):
    rng = random.Random(5)
    texts = []
    for i in range(120):
        text = " ".join(words(n := rng.choice([30, 55, 70]), rng.randint(0, 25)).split()[: n if i % 3 else 20] * (1 if i % 3 else 4))
        text += rng.choice(["", "", " 5%", " | a"]) + rng.choice(["", "", " LOUD" * 9])
        texts.append((i, text if i % 17 else rng.choice([None, ""]), rng.choice(["a", "b", None, ""])))
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)]
    _save(spark.createDataFrame(texts, "doc_id long, text string, source string"), tmp_path, "documents")
    _save(spark.createDataFrame([*labels, labels[0]], "doc_id long, quality int, toxic int"), tmp_path, "labels")
    found = {(r["part"], r["filter_order"], r["step"]): r for r in queries.filter_interactions(spark, str(tmp_path)).collect()}
    rows, label = list(_fails(texts)), {i: (quality == 1, toxic == 1) for i, quality, toxic in labels}
    assert len(found) == 3 * 600 and {letter for *_, failed in rows for letter in failed} == set("ABCDE")
    over_all_orders = Counter()
    for part in ("a", "b", ""):
        for order in permutations("ABCDE"):
            left = [(i, failed) for i, p, failed in rows if p == part]
            everything = left
            for step, letter in enumerate(order, 1):
                gone, left = [r for r in left if letter in r[1]], [r for r in left if letter not in r[1]]
                row = found[part, "".join(order), step]
                over_all_orders[part, letter] += len(gone)
                assert (row["kept"], row["removed"]) == (len(left), len(gone))
                assert row["redundant"] == sum(letter in failed for _, failed in everything) - len(gone)
                assert row["unique_fails"] == sum(failed == {letter} for _, failed in everything)
                assert (row["good_lost"], row["toxic_lost"]) == tuple(sum(label.get(i, (False, False))[n] for i, _ in gone) for n in (0, 1))
    assert all(r["shapley"] == over_all_orders[part, order[step - 1]] for (part, order, step), r in found.items())


def test_audit_of_odd_and_empty_tables(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1, None), (1, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.measured_rows(odd_documents, labels)
    last = filter_audit.audit(rows, filter_audit.failing_rows(rows)).where("step = 5")
    # Ids 4 and 5 are too short; rows that repeat with their id are no copies of a smaller one.
    assert last.select("part", "kept").distinct().count() == 4 and last.agg(F.sum("kept")).first()[0] % 120 == 0
    rows = filter_audit.measured_rows(no_documents, labels)
    assert filter_audit.audit(rows, filter_audit.failing_rows(rows)).count() == 0


def _reordered(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    start, end = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:start], units[start:end], units[end:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_reordered_texts_match_a_plain_version_and_come_back(spark, tmp_path):
    rng = random.Random(2)
    alphabet = ["ab", "Z", " ", "\n", "é", "日", "😀", "<", ">", "P", "\x00", "1"]
    texts = [(i, "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60)))) for i in range(250)]
    # Texts of many frames, one of them a single unit.
    texts += [(250 + i, rng.choice([words(40_000, i), "q" * 150_000, "ü, " * 50_000])) for i in range(12)]
    texts += [(300, None), (301, "a <S> b"), (302, "<P"), (303, "<M>")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    outputs = {r["doc_id"]: r for r in fill_in_middle.output_texts(fill_in_middle.fill_in_middle(documents)).collect()}
    _save(documents, tmp_path, "documents")
    digests = {r["doc_id"]: r for r in queries.middle_filling(spark, str(tmp_path)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for doc_id, text in texts:
        expected = _reordered(doc_id, text or "")
        assert tuple(outputs[doc_id])[1:] == (*expected, text or "")
        assert tuple(digests[doc_id])[1:] == (*expected[:4], sha(expected[4]), sha(text or ""))
    assert {r["form"] for r in outputs.values()} == {"plain", "psm", "spm"}


def test_a_cut_reads_one_frame_only():
    framer = fill_in_middle.Framer()
    frames = framer.frames(b"word " * 10_000, size=1_000)
    read = []
    unpack = framer.unpack
    framer.unpack = lambda data: read.append(data) or unpack(data)
    left, right = framer.cut(frames, 9_999)
    assert len(read) == 1 and sum(f.units for f in left) == 9_999
    assert b"".join(framer.read([*left, *right])) == b"word " * 10_000


def test_reordering_odd_and_empty_tables(odd_documents, no_documents):
    found = fill_in_middle.output_texts(fill_in_middle.fill_in_middle(odd_documents)).collect()
    assert sorted(r["original"] for r in found) == sorted(r["text"] or "" for r in odd_documents.select("text").collect())
    assert len({tuple(r) for r in found if r["doc_id"] == 7}) == 1
    assert fill_in_middle.output_digests(fill_in_middle.fill_in_middle(no_documents)).count() == 0
