"""A language model over word classes, which scores texts by how likely their words are.

The chance of a word is that of its class after the class of the word before,
times that of the word within its class. Exchange clustering finds the classes:
words move, one after another, to the class that makes the training texts most
likely. Words that are common enough are clustered one by one. All others take
part in groups by their endings, so every word has a class, even one never seen.

Tasks count how often each of these items follows each. That matrix, whose size
does not depend on the corpus, is all that the clustering needs.

The counts of all words are a table that grows with the corpus. Its common words
reach every task: there are n words at most that each make up 1/n of all tokens,
and together they are no longer than n average tokens. Only the rarer words of a
text are joined with the table, and none of them is common enough to be a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.llm.common import slices, stored

#: Stands for the end of a text, and for what comes before its first word. No word has a space.
END = " "
ADDED = 0.1
SLICE_BYTES = 8 << 20
#: Words making up less than one in so many tokens are looked up by a join.
COMMON = 1_000_000
#: Words making up less than one in so many tokens are clustered by their endings, in so many groups.
CLUSTERED, ENDINGS = 4_000, 2_039


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the tenth that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


@dataclass(frozen=True)
class Tokens:
    """The tokens of some texts: distinct words, the place of each token in them, and the text it belongs to."""

    words: pa.Array
    codes: np.ndarray
    text: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> Tokens:
        """Words with A-Z lower-cased and one END a text; a null text has its END alone."""
        parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        owner, words = pc.list_parent_indices(parts).to_numpy(), pc.list_flatten(parts)
        real = pc.greater(pc.binary_length(words), 0)
        owner, words = owner[real.to_numpy(zero_copy_only=False)], words.filter(real).dictionary_encode()
        ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
        codes = np.insert(words.indices.to_numpy(), ends, len(words.dictionary))
        distinct = pa.concat_arrays([words.dictionary, pa.array([END], words.dictionary.type)])
        return Tokens(distinct, codes, np.insert(owner, ends, np.arange(len(texts))))


def count_words(documents: DataFrame) -> DataFrame:
    """Stored counts of every token of ``documents`` (text, held_out): word, n in all texts, trained in those not held out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            tokens = Tokens.of(batch.column("text"))
            learned = ~batch.column("held_out").to_numpy(zero_copy_only=False)[tokens.text]
            n, trained = (np.bincount(codes, minlength=len(tokens.words)) for codes in (tokens.codes, tokens.codes[learned]))
            yield pa.record_batch([tokens.words, pa.array(n), pa.array(trained)], names=["word", "n", "trained"])

    counts = documents.select("text", "held_out").mapInArrow(count, "word string, n long, trained long")
    return stored(counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained")), "word-counts")


@dataclass(frozen=True)
class Items:
    """What is clustered: END, each of the most common words, and groups of all others by their endings."""

    common: pa.Array
    trained: np.ndarray
    own: int

    @property
    def size(self) -> int:
        return self.own + ENDINGS

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word among the common ones (-1: none), and its item."""
        place = pc.fill_null(pc.index_in(words, self.common), -1).to_numpy()
        ends = pc.binary_length(words).to_numpy().cumsum()
        letters = np.frombuffer(b"".join(pc.binary_join_element_wise("  ", words, "").cast(pa.binary()).to_pylist()), np.uint8)
        last = ends + 2 * np.arange(1, len(words) + 1) - 1
        ending = (letters[last].astype(np.int64) << 16) + (letters[last - 1].astype(np.int64) << 8) + letters[last - 2]
        return place, np.where((place >= 0) & (place < self.own), place, self.own + ending % ENDINGS)


def common_words(words: DataFrame, common: int, clustered: int) -> Items:
    total = words.agg(F.sum("n")).first()[0] or 0
    rows = words.where((F.col("n") * common >= total) | (F.col("word") == END)).toArrow().to_pandas()
    rows = rows.assign(first=rows["word"] != END).sort_values(["first", "n", "word"], ascending=[True, False, True])
    own = int(((rows["n"] * clustered >= total) | ~rows["first"]).sum())
    return Items(pa.array(rows["word"], pa.string()), rows["trained"].to_numpy(np.int64), own)


def pair_counts(documents: DataFrame, items: Items) -> np.ndarray:
    """How often each item follows each in the texts of ``documents`` that are not held out.

    The matrix has a row and a column for each item, so its size is bounded by
    the settings and not by the corpus.
    """
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, held = shared.value, []
        for batch in slices(batches, limit=SLICE_BYTES):
            tokens = Tokens.of(batch.column("text"))
            now = items.of(tokens.words)[1][tokens.codes]
            # Item 0 is END, which also comes before the first word.
            before = np.concatenate([[0], now[:-1]])
            held.append(np.unique(before * items.size + now, return_counts=True))
            if sum(len(pair) for pair, _ in held) > 4 << 20:
                yield _added(held)
                held = []
        if held:
            yield _added(held)

    counts = documents.where("not held_out").select("text").mapInArrow(pairs, "pair long, n long")
    found = counts.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(items.size**2, np.float32)
    matrix[found["pair"].to_numpy()] = found["n"].to_numpy()
    return matrix.reshape(items.size, items.size)


def _added(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    pairs, place = np.unique(np.concatenate([pair for pair, _ in held]), return_inverse=True)
    n = np.bincount(place, np.concatenate([n for _, n in held])).astype(np.int64)
    return pa.record_batch([pa.array(pairs), pa.array(n)], names=["pair", "n"])


def _information(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _move(follows: np.ndarray, to: int, after: np.ndarray, before: np.ndarray, own: float) -> None:
    """Add to ``follows`` an item of class ``to``, given its neighbours other than itself."""
    follows[to, :] += after
    follows[:, to] += before
    follows[to, to] += own


def best_class(after: np.ndarray, before: np.ndarray, own: float, rest: np.ndarray, firsts: np.ndarray, seconds: np.ndarray) -> int:
    """The class that makes the text most likely for an item with these neighbours other than itself.

    ``rest`` is how often classes follow each other without the item, ``firsts``
    and ``seconds`` how often each comes first and second in all other pairs.
    Class 0 belongs to END alone.
    """
    gains = (_information(rest + after) - _information(rest)).sum(axis=1) + (_information(rest.T + before) - _information(rest.T)).sum(axis=1)
    diagonal = np.diag(rest)
    gains += _information(diagonal + after + before + own) + _information(diagonal)
    gains -= _information(diagonal + after) + _information(diagonal + before)
    gains -= _information(firsts + after.sum() + own) - _information(firsts)
    gains -= _information(seconds + before.sum() + own) - _information(seconds)
    return int(gains[1:].argmax()) + 1


def exchange(pairs: np.ndarray, k: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of each item of pair_counts after ``rounds`` of exchange at most, and how often classes follow each other."""
    classes = np.arange(len(pairs)) % (k - 1) + 1
    classes[0] = 0
    follows = np.zeros((k, k))
    for row, group in zip(pairs, classes, strict=True):
        follows[group] += np.bincount(classes, row, k)
    known = np.flatnonzero(pairs.any(axis=1))
    for _ in range(rounds):
        earlier = classes.copy()
        for item in known[known > 0]:
            now, own = classes[item], float(pairs[item, item])
            after, before = (np.bincount(classes, side, k) for side in (pairs[item], pairs[:, item]))
            firsts, seconds = follows.sum(axis=1), follows.sum(axis=0)
            firsts[now] -= after.sum()
            seconds[now] -= before.sum()
            after[now] -= own
            before[now] -= own
            _move(follows, now, -after, -before, -own)
            classes[item] = best_class(after, before, own, follows, firsts, seconds)
            _move(follows, classes[item], after, before, own)
        if (classes == earlier).all():
            break
    return classes, follows


@dataclass(frozen=True)
class ClassModel:
    """Classes of items, log10 chances of one class after another, and log10 of what word counts are divided by in each class."""

    items: Items
    classes: np.ndarray
    after: np.ndarray
    divisor: np.ndarray
    train_tokens: int
    train_words: int


def fit(documents: DataFrame, words: DataFrame, k: int = 64, rounds: int = 12, common: int = COMMON, clustered: int = CLUSTERED) -> ClassModel:
    """Learn a model of ``k`` classes from ``documents`` (text, held_out) that are not held out, and their count_words."""
    items = common_words(words, common, clustered)
    classes, follows = exchange(pair_counts(documents, items), k, rounds)
    shared = documents.sparkSession.sparkContext.broadcast((items, classes))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, classes = shared.value
        for batch in batches:
            if batch.num_rows:
                group = classes[items.of(batch.column("word"))[1]]
                sums = [np.bincount(group, weights, k) for weights in (batch.column("trained").to_numpy(), None)]
                yield pa.record_batch([pa.array(np.arange(k)), *(pa.array(s.astype(np.int64)) for s in sums)], names=["class", "tokens", "words"])

    by_class = words.where("trained > 0").mapInArrow(sizes, "class long, tokens long, words long")
    tokens, distinct = np.zeros(k), np.zeros(k)
    for row in by_class.groupBy("class").agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).collect():
        tokens[row["class"]], distinct[row["class"]] = row["tokens"], row["words"]
    share = (tokens + ADDED) / (tokens + ADDED).sum()
    after = np.log10((follows + share) / (follows.sum(axis=1, keepdims=True) + 1))
    return ClassModel(items, classes, after, np.log10(tokens + ADDED * (distinct + 1)), int(tokens.sum()), int(distinct.sum()))


def score(documents: DataFrame, words: DataFrame, model: ClassModel) -> DataFrame:
    """The log10 probability of every whole text of ``documents`` (doc_id, text, held_out), by ``model`` and by word counts alone.

    Returns one row for each row: doc_id, held_out, n_tokens (words and the
    end), n_known (those in the training texts), base_score and score. A null or
    empty text has its end alone. A word that was never seen counts as one more
    word of its class.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, limit=SLICE_BYTES):
            tokens, texts = Tokens.of(batch.column("text")), batch.num_rows
            place, item = model.items.of(tokens.words)
            group = model.classes[item][tokens.codes]
            chance = model.after[np.concatenate([[0], group[:-1]]), group] - model.divisor[group]
            common, trained = place >= 0, np.append(model.items.trained, 0)[place]
            weight = np.where(common, np.log10(trained + ADDED), 0.0)
            per_text = lambda values: np.bincount(tokens.text, values, texts)
            known = per_text((trained > 0)[tokens.codes])
            rare = ~common[tokens.codes]
            pairs, n = np.unique(tokens.text[rare].astype(np.int64) * len(tokens.words) + tokens.codes[rare], return_counts=True)
            row = batch.column("row")
            whole = [
                # No word has a space, so that this row of the text meets no other.
                pc.binary_join_element_wise(" ", row.cast(pa.string()), " "),
                row,
                pa.array(np.ones(texts, np.int64)),
                batch.column("doc_id"),
                batch.column("held_out"),
                pa.array(np.bincount(tokens.text, minlength=texts)),
                pa.array(known.astype(np.int64)),
                pa.array(per_text(weight[tokens.codes])),
                pa.array(per_text(chance)),
            ]
            words = [tokens.words.take(pa.array(pairs % len(tokens.words))), row.take(pa.array(pairs // len(tokens.words))), pa.array(n)]
            names = ["word", "row", "times", "doc_id", "held_out", "n_tokens", "known", "weight", "chance"]
            yield pa.record_batch(whole, names=names)
            yield pa.record_batch([*words, *(pa.nulls(len(n), column.type) for column in whole[3:])], names=names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "held_out")
    parts = rows.mapInArrow(
        look_up, f"word string, row long, times long, doc_id {kind}, held_out boolean, n_tokens long, known long, weight double, chance double"
    )
    joined = parts.join(words.where("trained > 0").select("word", "trained"), "word", "left")
    is_word = F.col("n_tokens").isNull()
    known = F.when(~is_word, F.col("known")).when(F.col("trained") > 0, F.col("times")).otherwise(0)
    weight = F.when(is_word, F.col("times") * F.log10(F.coalesce("trained", F.lit(0)) + ADDED)).otherwise(F.col("weight"))
    sums = joined.groupBy("row").agg(
        *(F.max(name).alias(name) for name in ("doc_id", "held_out", "n_tokens", "chance")), F.sum(known).alias("n_known"), F.sum(weight).alias("weight")
    )
    divisor = float(np.log10(model.train_tokens + ADDED * (model.train_words + 1)))
    return sums.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        (F.col("weight") - F.col("n_tokens") * divisor).alias("base_score"),
        (F.col("weight") + F.col("chance")).alias("score"),
    )
