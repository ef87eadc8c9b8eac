"""Language identification: known words first, then ever shorter character n-grams.

A word of the lexicon scores by its log frequency in each language. Any other word falls back to
the longest of its character n-grams that the lexicon's words hold, down to single characters.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST_GRAM = 5
#: The evidence of a text counts as that of so many average words at most, so scores stay graded.
EVIDENCE_WORDS = 20


def words(text: str | None) -> list[str]:
    """Lower-cased words with at least one letter; signs such as ½ or ² alone are none."""
    return [w for w in WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))] if text else []


def _grams(word: str, size: int) -> list[str]:
    marked = f"<{word}>"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def _log_frequencies(counts: dict[str, np.ndarray]) -> tuple[dict[str, int], np.ndarray]:
    """Row numbers, and smoothed log frequencies per language with each row's mean taken off."""
    rows = {item: i for i, item in enumerate(counts)}
    table = np.array(list(counts.values()), dtype=np.float64) + 0.5
    logs = np.log(table / table.sum(axis=0))
    return rows, logs - logs.mean(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Word and n-gram scores per language. ``languages`` is empty when nothing was learned."""

    languages: list[str]
    word_rows: dict[str, int]
    word_scores: np.ndarray
    gram_rows: dict[str, int]
    gram_scores: np.ndarray
    prior: np.ndarray

    def _longest_grams(self, word: str) -> list[int]:
        """Rows of the word's known n-grams of the greatest length of which any is known."""
        for size in range(LONGEST_GRAM, 0, -1):
            if rows := [r for g in _grams(word, size) if (r := self.gram_rows.get(g)) is not None]:
                return rows
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``('und', 0)`` without any letter."""
        found = words(text)
        if not found or not self.languages:
            return UNKNOWN, 0.0
        rows = list(map(self.word_rows.get, found))
        total = self.word_scores[[r for r in rows if r is not None]].sum(axis=0)
        grams: list[int] = []
        shares: list[float] = []
        for word, row in zip(found, rows):
            if row is None and (known := self._longest_grams(word)):
                grams += known
                shares += [1 / len(known)] * len(known)
        if grams:
            total = total + np.array(shares) @ self.gram_scores[grams]
        logits = total * min(1.0, EVIDENCE_WORDS / len(found)) + self.prior
        odds = np.exp(logits - logits.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_documents: int = 10_000,
    max_words: int = 50_000,
) -> LanguageModel:
    """Learn word and n-gram frequencies from rows with a language.

    The fit reads a hash sample of about ``max_documents`` rows and keeps the ``max_words`` most
    frequent words, so its size does not depend on the table's. Rows with a null text or
    language teach nothing; without any other row the model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    n = labelled.where(F.col(lang).isNotNull()).count()
    share = min(1.0, max_documents / max(n, 1))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for content, language in zip(batch["text"], batch["lang"]):
                totals[language].update(words(content))
        for language, found in totals.items():
            yield pd.DataFrame({"lang": language, "word": list(found), "n": list(found.values())})

    counted = sample.mapInPandas(count, "lang string, word string, n long")
    languages = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0)), {}, np.zeros((0, 0)), np.zeros(0))
    per_language = [F.sum(F.when(F.col("lang") == code, F.col("n")).otherwise(0)) for code in languages]
    per_word = counted.groupBy("word").agg(F.sum("n").alias("total"), F.array(*per_language).alias("counts"))
    top = per_word.orderBy(F.desc("total"), "word").limit(max_words).toPandas()
    table = np.array(top["counts"].tolist(), dtype=np.float64).reshape(-1, len(languages))
    word_counts = dict(zip(top["word"], table))
    gram_counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for word, row in word_counts.items():
        for size in range(1, LONGEST_GRAM + 1):
            for gram in _grams(word, size):
                gram_counts[gram] += row
    spread = table.sum(axis=0) + 1.0
    return LanguageModel(
        languages, *_log_frequencies(word_counts), *_log_frequencies(gram_counts), np.log(spread / spread.sum())
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document: the key, the columns of ``keep``, ``lang_pred`` and ``score``.

    Whole texts are read. A null text and a text without letters give ``und`` and score 0.
    Repeated rows stay and an empty table gives an empty result. No other column is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            yield pd.DataFrame([known.predict(t) for t in texts], columns=["lang_pred", "score"])

    kept = dict.fromkeys((key, *keep))
    judged = docs.select(*kept, predict(F.col(text)).alias("__judged"))
    return judged.select(*kept, "__judged.lang_pred", "__judged.score")
