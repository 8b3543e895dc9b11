"""Language identification by word frequencies with back-off to character n-grams.

A known word counts with its log frequency in each language. A word never seen in training backs
off to its character n-grams: the longest ones that are known speak for it, shorter ones only where
longer ones are missing. The language with the highest sum wins.

Frequencies are counted over all training texts. The model keeps the most frequent words and n-grams of
each language, so a language with few texts has as many as one with most of them. Their numbers are
parameters, so the model has the same size whatever the corpus.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import stored

_WORDS = re.compile(r"[^\W\d_]+")
#: Counts that a training task holds before it passes them on.
MEMORY_WORDS = 200_000


@dataclass(frozen=True)
class ModelSize:
    """``words`` and ``ngrams`` are those kept for each language."""

    words: int = 50_000
    ngrams: int = 15_000
    longest_ngram: int = 4


def words_of(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def ngrams_of(word: str, size: int) -> list[str]:
    """Character n-grams of ``word`` with its borders marked."""
    marked = f"<{word}>"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, Counter] = {}

    def rows() -> pd.DataFrame:
        found = [(lang, word, n) for lang, c in counts.items() for word, n in c.items()]
        return pd.DataFrame(found, columns=["lang", "term", "n"])

    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            counts.setdefault(lang, Counter()).update(words_of(text))
            if sum(map(len, counts.values())) > MEMORY_WORDS:
                yield rows()
                counts = {}
    yield rows()


class LanguageModel:
    """Log frequencies of words and n-grams per language."""

    def __init__(self, languages: list[str], words: pd.DataFrame, ngrams: pd.DataFrame, longest: int):
        self.languages, self.longest = languages, longest
        # Each term has a row in ``logs``: words first, then n-grams.
        self.words = {term: i for i, term in enumerate(words["term"])}
        self.ngrams = {term: len(words) + i for i, term in enumerate(ngrams["term"])}
        self.logs = np.concatenate((self._logs(words), self._logs(ngrams)))

    def _logs(self, counts: pd.DataFrame) -> np.ndarray:
        """Log frequencies; ``counts`` holds a term and its count per language in each row."""
        n = np.array(counts["counts"].tolist(), dtype=np.float64).reshape(len(counts), len(self.languages))
        return np.log((n + 0.5) / (n.sum(axis=0) + 0.5 * max(1, len(n))))

    def rows_of(self, word: str) -> list[int]:
        """The rows of ``logs`` that speak for ``word``: its own, or those of its longest known n-grams."""
        if word in self.words:
            return [self.words[word]]
        for size in range(self.longest, 0, -1):
            known = [self.ngrams[g] for g in ngrams_of(word, size) if g in self.ngrams]
            if known:
                return known
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` for a text without letters."""
        words = Counter(words_of(text))
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return "und", 0.0
        rows: list[int] = []
        weights: list[float] = []
        for word, n in words.items():
            own = self.rows_of(word)
            rows += own
            weights += [n / len(own)] * len(own) if own else ()
        scores = np.array(weights) @ self.logs[np.array(rows, dtype=np.int64)]
        best = int(np.argmax(scores))
        return self.languages[best], float(1.0 / np.exp(scores - scores[best]).sum())


def train(labelled: DataFrame, size: ModelSize = ModelSize()) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of every row; rows without a language teach nothing."""
    known = labelled.where(F.col("lang").isNotNull()).select("text", "lang")
    schema = "lang string, term string, n long"
    counts = known.mapInPandas(_count_words, schema).groupBy("lang", "term").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())  # one row per language

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams: Counter = Counter()
            for lang, word, n in zip(batch["lang"], batch["term"], batch["n"]):
                for length in range(1, size.longest_ngram + 1):
                    for gram in ngrams_of(word, length):
                        grams[lang, gram] += n
            yield pd.DataFrame([(*key, n) for key, n in grams.items()], columns=["lang", "term", "n"])

    def most_frequent(terms: DataFrame, limit: int) -> pd.DataFrame:
        per_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)) for lang in languages]
        wide = stored(terms.groupBy("term").agg(F.array(*per_language).alias("counts")), "term-counts")
        own = [wide.where(F.col("counts")[i] > 0).orderBy(F.desc(F.col("counts")[i]), "term").limit(limit) for i in range(len(languages))]
        return functools.reduce(DataFrame.union, own).dropDuplicates(["term"]).orderBy("term").toPandas()

    if not languages:
        nothing = pd.DataFrame({"term": [], "counts": []})
        return LanguageModel([], nothing, nothing, size.longest_ngram)
    return LanguageModel(
        languages, most_frequent(counts, size.words), most_frequent(counts.mapInPandas(split, schema), size.ngrams), size.longest_ngram
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    A NULL text, and one without letters, is ``und`` with score 0; so is every text if the model saw
    no labelled row. Rows that repeat a document get equal results. An empty table gives an empty
    result. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded by ``ModelSize`` and the number of languages

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    return docs.select("doc_id", "text").mapInPandas(apply, schema)
