"""Quality rules as weak supervision.

Each rule looks at a few measures of a text and votes good, votes bad, or
abstains. No rule is trusted alone: expectation-maximisation over the counts of
vote patterns estimates how each rule votes on good and on bad texts, and Bayes'
rule turns a text's votes into the probability that it is good.

The measures need one pass over the texts. The pattern counts hold at most
3 ** len(rules()) rows however large the corpus is, so fitting runs on the driver.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_upper",
    "n_lower",
    "n_exclaims",
    "n_symbol_runs",
)
MEASURES_TYPE = ", ".join(f"{name} long" for name in MEASURES)
SPACES, SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
SYMBOL_RUN = re.compile(rb"[#*$%&|<>]+")
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
WINDOW = 5


def repeated_words(words: list, size: int = WINDOW) -> int:
    """Words that lie in a window of ``size`` words found at least twice, the first time included."""
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict = {}
    covered = np.zeros(len(words) + 1, np.int64)
    for i, window in enumerate(windows):
        first = seen.setdefault(window, i)
        if first != i:
            for start in (first, i):
                covered[start] += 1
                covered[start + size] -= 1
    return int((np.cumsum(covered) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of MEASURES for one whole text; all zero for a null one."""
    if not text:
        return (0,) * len(MEASURES)
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes.split() cuts at exactly the characters of SPACES
    lines = [line for line in raw.split(b"\n") if line.strip()]
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    return (
        len(words),
        len(text) - without(SPACES),
        without(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(set(words)),
        without(UPPER),
        without(LOWER),
        raw.count(b"!"),
        len(SYMBOL_RUN.findall(raw)),
    )


def text_measures(text: Column) -> Column:
    """A struct of MEASURES for each whole text."""

    @F.pandas_udf(MEASURES_TYPE)
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=MEASURES, dtype="int64")

    return measures(text)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, tuple[Column, Column]]:
    """Each rule's name with its conditions for a bad and for a good vote; neither: it abstains."""
    capitals = F.col("n_upper") / F.greatest(F.col("n_upper") + F.col("n_lower"), F.lit(1))
    variety = F.log1p("n_distinct_words") / F.log1p(F.greatest(F.col("n_words"), F.lit(1)))
    length = _share("word_chars", "n_words")
    long_enough = F.col("n_words") >= 30
    return {
        "symbol_share": (_share("n_symbols", "word_chars") > 0.03, _share("n_symbols", "word_chars") < 0.005),
        "marked_words": (_share("n_symbol_runs", "n_words") > 0.15, _share("n_symbol_runs", "n_words") < 0.03),
        "capitals": (capitals > 0.4, capitals < 0.15),
        "exclamations": (_share("n_exclaims", "n_words") > 0.2, _share("n_exclaims", "n_words") < 0.03),
        "repeated_words": (_share("n_repeat_words", "n_words") > 0.2, _share("n_repeat_words", "n_words") < 0.15),
        "repeated_lines": (_share("n_dup_lines", "n_lines") > 0.4, (F.col("n_dup_lines") == 0) & (F.col("n_lines") > 2)),
        "variety": (long_enough & (variety < 0.6), long_enough & (variety > 0.8)),
        "word_length": ((length < 2.5) | (length > 15), length.between(3, 11)),
    }


def votes() -> Column:
    """One array of votes, in the order of ``rules()``: 1 good, -1 bad, 0 abstained."""
    return F.array(*(F.when(bad, -1).when(good, 1).otherwise(0) for bad, good in rules().values()))


@dataclass(frozen=True)
class RuleModel:
    """The share of good texts, and how often each rule votes bad, abstains and votes good on bad and on good texts."""

    good: float
    votes_on_bad: tuple[tuple[float, float, float], ...]
    votes_on_good: tuple[tuple[float, float, float], ...]

    def probability(self) -> Column:
        """The probability that a text with these measures is good."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for (bad, good), on_bad, on_good in zip(rules().values(), self.votes_on_bad, self.votes_on_good, strict=True):
            against, nothing, by = (math.log(g / b) for b, g in zip(on_bad, on_good, strict=True))
            odds = odds + F.when(bad, against).when(good, by).otherwise(nothing)
        return 1 / (1 + F.exp(-odds))


def fit_rules(measures: DataFrame, rounds: int = 50) -> RuleModel:
    """Estimate how far each rule can be trusted from how often the rules agree, without any labels.

    ``measures`` has the columns MEASURES. At first a text with any bad vote
    is taken to be bad. Each round then
    counts every rule's votes on likely bad and likely good texts, and weighs
    every pattern of votes anew by these counts. Imaginary votes, a tenth of the
    real ones and mostly right, keep rules that seldom vote from being explained
    away. An empty table leaves those alone.
    """
    patterns = measures.groupBy(votes().alias("votes")).count().collect()
    cast = np.array([p["votes"] for p in patterns], int).reshape(-1, len(rules()))
    counts = np.array([p["count"] for p in patterns], float)
    shown = np.stack([cast == vote for vote in (-1, 0, 1)], axis=2).astype(float)
    posterior = np.where((cast < 0).any(axis=1), 0.05, 0.98)
    imagined = (1 + counts.sum() / 10) * np.array([[0.4, 0.3, 0.3], [0.02, 0.28, 0.7]])
    for _ in range(rounds):
        seen = np.stack([np.einsum("p,prv->rv", counts * share, shown) for share in (1 - posterior, posterior)])
        chances = seen + imagined[:, None, :]
        chances /= chances.sum(axis=2, keepdims=True)
        good = (counts @ posterior + 8) / (counts.sum() + 10)
        odds = math.log(good / (1 - good)) + np.einsum("prv,rv->p", shown, np.log(chances[1] / chances[0]))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    as_tuples = lambda table: tuple(tuple(float(x) for x in row) for row in table)
    return RuleModel(float(good), as_tuples(chances[0]), as_tuples(chances[1]))


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def judge(measures: DataFrame, model: RuleModel, threshold: float = 0.5) -> DataFrame:
    """``measures`` with base_failed, probability (to be good) and kept; a text that fails the base is never kept."""
    return measures.withColumns({"base_failed": base_failed(), "probability": model.probability()}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= threshold)
    )


def keep_good(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that the rules keep, with all their columns.

    The texts are measured twice: once to fit the rules over the whole table,
    once to apply them. That needs no shuffle of texts and no unique id. Null
    and empty texts are rejected; repeated rows are judged alike.
    """
    model = fit_rules(documents.select(text_measures(F.col("text")).alias("m")).select("m.*"))
    measured = documents.select(F.struct("*").alias("row"), text_measures(F.col("text")).alias("m")).select("row", "m.*")
    return judge(measured, model, threshold).where("kept").select("row.*")
