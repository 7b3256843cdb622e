"""Language identification: known words first, then ever shorter character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import corpus_table, workers_ready

UNKNOWN = "und"
# The model is fitted on about this many different labelled documents, drawn by a hash of text and language.
FIT_DOCUMENTS = 4_000
# Entries kept of the model's two tables, the most frequent first: they bound what every worker holds.
MODEL_WORDS = 60_000
MODEL_GRAMS = 60_000
LONGEST_GRAM = 4
# Unseen words whose scores a worker remembers before it starts afresh. Bounds memory only.
MEMORY_WORDS = 500_000

# Runs of letters; marks, digits and punctuation separate words.
_WORDS = re.compile(r"[^\W\d_]+").findall


class LanguageModel:
    """Log frequency of words and of n-grams (``<`` and ``>`` mark a word's ends) in each language."""

    def __init__(self, languages: list[str], words: dict[str, np.ndarray], grams: dict[str, np.ndarray]):
        self.languages = languages
        self._words = {w: i for i, w in enumerate(words)}
        self._grams = {g: len(words) + i for i, g in enumerate(grams)}
        # The last row serves words of which nothing is known.
        self._logs = np.array([*words.values(), *grams.values(), np.zeros(len(languages))], dtype=np.float32)

    def _evidence(self, word: str) -> list[int]:
        if word in self._words:
            return [self._words[word]]
        marked, grams, known, at = f"<{word}>", self._grams, [], 0
        while at < len(marked):
            for n in range(LONGEST_GRAM, 0, -1):
                if (row := grams.get(marked[at : at + n])) is not None:
                    known.append(row)
                    break
            at += n
        return known or [len(self._logs) - 1]

    def scores(self, words: list[str]) -> np.ndarray:
        """A row per word: its own log frequencies if known, else the mean over n-grams, each the longest known where the last one ended."""
        rows = [self._evidence(w) for w in words]
        sizes = np.array([len(r) for r in rows])
        flat = self._logs[[i for r in rows for i in r]]
        return np.add.reduceat(flat, np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]


def _log_frequencies(counts: DataFrame, key: str, keep: int, languages: list[str]) -> dict[str, np.ndarray]:
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    by_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    top = counts.groupBy(key).agg(*by_language, F.sum("n").alias("n")).orderBy(F.desc("n"), key).limit(keep).toPandas()
    seen = top[[f"n{i}" for i in range(len(languages))]].to_numpy(dtype=np.float64)
    size = np.array([totals.get(lang, 0) for lang in languages], dtype=np.float64)
    logs = np.log((seen + 0.5) / (size + 0.5 * max(1, len(top)))).astype(np.float32)
    return dict(zip(top[key], logs, strict=True))


def _sample(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` of the different ``rows``, or all if they are fewer; never none of some.

    Rows with the lowest hashes are taken. Only hashes of all rows are shuffled, never all texts.
    """
    hashed = F.xxhash64(*rows.columns)
    count, lowest = rows.select(hashed.alias("hash")).distinct().agg(F.count("*"), F.min("hash")).first()
    if count > size:
        rows = rows.where(hashed <= max(lowest, size * 2**64 // count - 2**63))
    return rows.distinct()


def fit_languages(labelled: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of labelled rows; rows without either are left out, and copies count once.

    Counting runs on the cluster; only the bounded word and n-gram tables reach the driver.
    """
    rows = _sample(labelled.where("text is not null and lang is not null").select("text", "lang"), fit_documents)
    words = (
        rows.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
        .persist()
    )
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    pieces = F.expr(
        f"""flatten(transform(sequence(1, {LONGEST_GRAM}), n ->
            transform(sequence(1, greatest(1, length(word) + 3 - n)), i -> substring(concat('<', word, '>'), i, n))))"""
    )
    grams = words.select("lang", "n", F.explode(pieces).alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    model = LanguageModel(
        languages,
        _log_frequencies(words, "word", MODEL_WORDS, languages),
        _log_frequencies(grams, "gram", MODEL_GRAMS, languages),
    )
    words.unpersist()
    return model


class _Scorer:
    """Scores whole texts, remembering each word's row of scores."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((MEMORY_WORDS, len(self._model.languages)), dtype=np.float32)

    def __call__(self, text: str | None) -> tuple[str, float]:
        words = _WORDS((text or "").lower())
        # Number signs such as a superscript two pass for word characters but are no letters.
        if not self._model.languages or not any(any(map(str.isalpha, w)) for w in words):
            return UNKNOWN, 0.0
        total = np.zeros(len(self._model.languages))
        for low in range(0, len(words), 10_000):
            part = words[low : low + 10_000]
            if len(self._rows) + len(part) > MEMORY_WORDS:
                self._forget()
            rows = self._rows
            if new := list(set(part).difference(rows)):
                self._scores[len(rows) : len(rows) + len(new)] = self._model.scores(new)
                rows.update(zip(new, range(len(rows), len(rows) + len(new)), strict=True))
            total += self._scores[[rows[w] for w in part]].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self._model.languages[best], float(1 / np.exp(total - total[best]).sum())


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the share of the winner among all languages (0 to 1).

    Each word of the whole text adds its log frequency per language. A text
    that is null or holds no letter gets ``und`` and 0, as does every text
    under a model without languages. Only the text is looked at; ties go to the
    first language in alphabetical order. Existing columns of these two names are replaced.
    """
    workers_ready(documents)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(shared.value)
        for texts in batches:
            yield pd.DataFrame([scorer(t) for t in texts], columns=["lang_pred", "score"])

    # A filter on the language would otherwise be moved below the prediction, which would then run twice for each text.
    once = predict.asNondeterministic()
    kept = documents.drop("lang_pred", "score")
    return kept.select(F.struct(*kept.columns).alias("row"), once("text").alias("found")).select("row.*", "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of the fit to measure it."""
    documents = corpus_table(spark, root, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    )
    model = fit_languages(documents.where("held_out is null or not held_out"))
    return predict_language(documents.select("doc_id", "held_out", "text"), model).drop("text")
