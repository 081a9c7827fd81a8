"""Language identification by a linear-chain conditional random field over words.

Every word gets a score for each language from hashed features: its n-grams
with word boundaries (which hold its prefixes and suffixes) and the word itself
as a lexicon entry. Learned transitions say how readily a text switches from
one language to another. Forward-backward over the whole text then gives each
word's language, also where languages are mixed; a text's language is the one
with most letters.

The model is small (a few hundred thousand weights) and fitted on a bounded
sample. Tasks work on whole Arrow batches: all texts of a batch form one chain
that starts anew at each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.llm.common import slices

BUCKETS = 1 << 17
GRAMS = (2, 3, 4)
UNKNOWN = "und"


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased runs of letters of all texts, and the number of words of each text (null: none)."""
    split = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}]+")
    words, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
    full = pc.greater(pc.binary_length(words), 0)
    return words.filter(full), np.bincount(owner[full.to_numpy(zero_copy_only=False)], minlength=len(texts))


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of each word, one after another, and where each word's features start."""
    marked = pc.binary_join_element_wise("\x02", words, "\x03", "").cast(pa.binary())
    offsets = np.frombuffer(marked.buffers()[1], np.int32)[marked.offset : marked.offset + len(marked) + 1].astype(np.int64)
    raw = np.frombuffer(marked.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64)
    offsets = offsets - offsets[0]
    end_of = np.repeat(offsets[1:], np.diff(offsets))
    place = np.arange(len(raw))
    code, found, owner = np.zeros(len(raw), np.uint64), [], []
    word_of = np.repeat(np.arange(len(words)), np.diff(offsets))
    for n in range(1, max(GRAMS) + 1):
        code = code * np.uint64(1_000_003)
        code[: len(raw) - n + 1] += raw[n - 1 :] + np.uint64(1)
        if n in GRAMS:
            inside = place + n <= end_of
            found.append(code[inside] * np.uint64(0x9E3779B97F4A7C15 + 2 * n))
            owner.append(word_of[inside])
    powers = np.cumprod(np.full(int(np.diff(offsets).max(initial=1)), 1_099_511_628_211, np.uint64))
    found.append(np.add.reduceat(raw * powers[place - offsets[word_of]], offsets[:-1]) * np.uint64(0x9E3779B97F4A7C15) if len(words) else code)
    owner.append(np.arange(len(words)))
    features, owner = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return (features[order] >> np.uint64(64 - 17)).astype(np.int64), np.searchsorted(owner[order], np.arange(len(words)))


@dataclass(frozen=True)
class LanguageModel:
    """Feature weights (buckets x languages), transition scores and start scores, all as logarithms."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    starts: np.ndarray

    def emissions(self, words: pa.Array) -> np.ndarray:
        """A score for each word and language; each distinct word is looked at once."""
        if not len(words):
            return np.zeros((0, len(self.languages)))
        coded = pc.dictionary_encode(words)
        features, starts = word_features(coded.dictionary)
        return np.add.reduceat(self.weights[features], starts, axis=0)[coded.indices.to_numpy()]

    def word_languages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """The probability of each language for every word, the number of words of each text, and the words."""
        words, counts = words_of(texts)
        if not self.languages:
            return np.zeros((len(words), 0)), counts, words
        first = np.zeros(len(words), bool)
        first[(np.cumsum(counts) - counts)[counts > 0]] = True
        return marginals(self.emissions(words), self.transitions, self.starts, first), counts, words


def marginals(emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Forward-backward over one chain that starts anew wherever ``first`` is set.

    The chain is cut into about sqrt(n) blocks that are walked side by side:
    products of the blocks' step matrices give the state at each block's
    border, from where the words inside follow exactly.
    """
    n, k = emissions.shape
    if not n:
        return emissions
    steps = int(np.ceil(np.sqrt(n)))
    blocks = -(-n // steps)
    scores = np.ones((blocks * steps, k))
    scores[:n] = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    scores = np.maximum(scores, 1e-30).reshape(blocks, steps, k)
    anew = np.ones(blocks * steps, bool)
    anew[:n] = first
    anew = anew.reshape(blocks, steps)
    follow, begin = np.exp(transitions), np.exp(starts)
    scale = lambda x, axes: x / x.sum(axis=axes, keepdims=True)

    def forward(state: np.ndarray, t: int) -> np.ndarray:
        """One word on from ``state``, whose last axes are (block, ..., language)."""
        shape = (blocks,) + (1,) * (state.ndim - 2) + (-1,)
        moved = (state.reshape(-1, k) @ follow).reshape(state.shape)
        if anew[:, t].any():
            moved[anew[:, t]] = state[anew[:, t]].sum(axis=-1, keepdims=True) * begin
        return moved * scores[:, t].reshape(shape)

    product = np.broadcast_to(np.eye(k), (blocks, k, k))
    for t in range(steps):
        product = scale(forward(product, t), (1, 2))
    ahead, behind = np.empty((blocks, k)), np.empty((blocks, k))
    state = np.full(k, 1 / k)
    for b in range(blocks):
        ahead[b] = state
        state = scale(state @ product[b], 0)
    state = np.full(k, 1 / k)
    for b in reversed(range(blocks)):
        behind[b] = state
        state = scale(product[b] @ state, 0)
    result = np.empty((blocks, steps, k))
    for t in range(steps):
        result[:, t] = ahead = scale(forward(ahead, t), 1)
    for t in reversed(range(steps)):
        result[:, t] *= behind
        onward = scores[:, t] * behind
        behind = np.where(anew[:, t, None], (onward @ begin)[:, None], onward @ follow.T)
        behind = scale(behind, 1)
    result = result.reshape(-1, k)[:n]
    return result / result.sum(axis=1, keepdims=True)


def fit_language_model(texts: list[str], languages: list[str], length: int = 48, rounds: int = 60, seed: int = 7) -> LanguageModel:
    """Fit the model by gradient ascent on chains spliced from texts of known language.

    A chain takes runs of words from random places of random texts, about
    twelve words at a time, so that switches occur in it and their likelihood
    is learned. ``length`` is the number of words of a chain.
    """
    names = tuple(sorted(set(languages)))
    words, counts = words_of(pa.array(texts, pa.string()))
    label = np.repeat(np.searchsorted(names, languages), counts)
    starts = (np.cumsum(counts) - counts)[counts > 0]
    sizes = counts[counts > 0]
    k = len(names)
    if not len(sizes):
        return LanguageModel(names, np.zeros((BUCKETS, k), np.float32), np.zeros((k, k)), np.zeros(k))
    random = np.random.default_rng(seed)
    runs = 2 * len(sizes) * max(1, length // 12)
    text = random.integers(len(sizes), size=runs)
    take = np.minimum(random.geometric(1 / 12, runs), sizes[text])
    begin = starts[text] + (random.random(runs) * (sizes[text] - take + 1)).astype(np.int64)
    chain = np.repeat(begin - (np.cumsum(take) - take), take) + np.arange(take.sum())
    chain = np.resize(chain, (max(1, len(chain) // length), length)).T

    coded = pc.dictionary_encode(words)
    features, first = word_features(coded.dictionary)
    per_word = np.diff(np.append(first, len(features)))
    word, truth = coded.indices.to_numpy()[chain], label[chain]
    chosen = np.eye(k)[truth]
    weights, moves, opening = np.zeros((BUCKETS, k)), np.zeros((k, k)), np.zeros(k)
    speed = [np.full_like(w, 1e-6) for w in (weights, moves, opening)]
    for _ in range(rounds):
        score = np.add.reduceat(weights[features], first, axis=0)
        score = np.exp(score - score.max(axis=1, keepdims=True))[word]
        follow = np.exp(moves)
        ahead, total = np.empty_like(score), np.empty(chain.shape)
        state = np.broadcast_to(np.exp(opening), score[0].shape)
        for t in range(length):
            state = (state if t == 0 else state @ follow) * score[t]
            total[t] = state.sum(axis=1)
            ahead[t] = state = state / total[t, :, None]
        expected, pairs, behind = np.empty_like(score), np.zeros((k, k)), np.ones_like(score[0])
        for t in reversed(range(length)):
            expected[t] = ahead[t] * behind
            if t:
                onward = score[t] * behind / total[t, :, None]
                pairs += follow * (ahead[t - 1].T @ onward)
                behind = onward @ follow.T
        error = (chosen - expected).reshape(-1, k)
        by_word = np.stack([np.bincount(word.ravel(), error[:, i], len(first)) for i in range(k)], axis=1)
        by_feature = np.stack([np.bincount(features, np.repeat(by_word[:, i], per_word), BUCKETS) for i in range(k)], axis=1)
        seen = np.zeros((k, k))
        np.add.at(seen, (truth[:-1].ravel(), truth[1:].ravel()), 1)
        slopes = (by_feature - 0.1 * weights, seen - pairs - 0.1 * moves, (chosen[0] - expected[0]).sum(axis=0) - 0.1 * opening)
        for value, slope, total_slope in zip((weights, moves, opening), slopes, speed, strict=True):
            total_slope += slope**2
            value += 0.3 * slope / np.sqrt(total_slope)
    return LanguageModel(names, weights.astype(np.float32), moves, opening)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on(documents: DataFrame, each: int = 150) -> LanguageModel:
    """Fit a model on ``documents`` (doc_id, text, lang): up to ``each`` texts of each language, the lowest by hash of their id.

    The sample is all that reaches the driver. Held-out documents and those
    without a language or text take no part.
    """
    known = documents.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy("ticket")
    tickets = known.select("lang", F.xxhash64("doc_id").alias("ticket")).withColumn("place", F.row_number().over(order)).where(F.col("place") <= each)
    last = tickets.groupBy("lang").agg(F.max("ticket").alias("last")).collect()
    of_language = F.lit(False)
    for row in last:
        of_language |= (F.col("lang") == row["lang"]) & (F.xxhash64("doc_id") <= row["last"])
    sample = known.where(of_language).select("text", "lang").orderBy("lang", F.xxhash64("text")).collect()
    return fit_language_model([r["text"] for r in sample], [r["lang"] for r in sample])


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and switches of every whole text of ``documents`` (doc_id, text).

    ``score`` is the probability-weighted share of the text's letters in the
    predicted language, ``switches`` how often the language changes from one
    word to the next. A text that is null or has no letter is ``und`` with
    score 0, as are all texts if the model knows no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in slices(batches, limit=4 << 20):
            chances, counts, words = model.word_languages(batch.column("text"))
            owner = np.repeat(np.arange(len(counts)), counts)
            letters = pc.utf8_length(words).to_numpy()
            shares = np.zeros((len(counts), len(model.languages) + 1))
            for i in range(len(model.languages)):
                shares[:, i] = np.bincount(owner, chances[:, i] * letters, len(counts))
            total = shares.sum(axis=1)
            best = np.where(total > 0, shares.argmax(axis=1), len(model.languages))
            score = np.where(total > 0, shares.max(axis=1) / np.maximum(total, 1e-9), 0.0)
            label = chances.argmax(axis=1) if len(model.languages) else owner
            changed = (label[1:] != label[:-1]) & (owner[1:] == owner[:-1])
            switches = np.bincount(owner[1:][changed], minlength=len(counts))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(switches)],
                names=["doc_id", "lang_pred", "score", "switches"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, switches long")
