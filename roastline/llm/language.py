"""Language identification with unigram models over the pieces of a public vocabulary.

Each language has a probability per piece.  The probability of a word is the
sum over all ways to cut it into pieces, which the forward algorithm gives,
and a text's score is the product over its words.  The piece probabilities
are learned by expectation maximisation over the same sum.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm.batches import read_table, smallest_hashes, tokenizer_path, with_text_columns
from roastline.llm.pieces import SPACE, Pieces, by_length, numbered

UNDETERMINED = "und"
SAMPLE_TEXTS = 500
_ROUNDS = 3
_UNKNOWN = 1e-7
#: Letters of a word, at most so many that the word's probability stays within a double.
_WORD = re.compile(r"[^\W\d_]{1,30}")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept for judging a model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def words_of(text: str | None) -> list[str]:
    """The lower-cased runs of letters of a text, each with a leading space; signs such as ² and ½ alone are no word."""
    return [SPACE + w for w in _WORD.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]


class LanguageModel:
    """Piece probabilities per language; ``languages`` may be empty, and then nothing is recognised."""

    def __init__(self, pieces: Pieces, languages: list[str]):
        self.pieces, self.languages = pieces, languages
        self.chances = np.full((pieces.size + 1, len(languages)), 1 / pieces.size)
        self.chances[-1] = _UNKNOWN

    def _forward(self, words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Chance of each prefix of each word per language; a letter outside the vocabulary counts as one unknown piece."""
        spans = self.pieces.spans(words)
        spans[0] = np.where(spans[0] < 0, self.pieces.size, spans[0])
        n = words.shape[1]
        chance = np.zeros((n + 1, len(words), len(self.languages)))
        chance[0] = 1
        for end in range(1, n + 1):
            for length in range(1, min(end, len(spans)) + 1):
                piece = spans[length - 1][:, end - length]
                hit = np.flatnonzero(piece >= 0)
                if len(hit):
                    chance[end, hit] += chance[end - length, hit] * self.chances[piece[hit]]
        return chance, spans

    def log_chances(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.zeros((len(words), len(self.languages)))
        for at, matrix in by_length(words):
            out[at] = np.log(self._forward(matrix)[0][-1])
        return out

    def learn(self, words: list[str], counts: np.ndarray) -> None:
        """One round of expectation maximisation; ``counts`` has a row per word and a column per language."""
        expected = np.full_like(self.chances, 0.01)
        for at, matrix in by_length(words):
            before, spans = self._forward(matrix)
            n = matrix.shape[1]
            after = np.zeros_like(before)
            after[n] = counts[at] / before[n]
            for start in range(n - 1, -1, -1):
                for length in range(1, min(n - start, len(spans)) + 1):
                    piece = spans[length - 1][:, start]
                    hit = np.flatnonzero(piece >= 0)
                    if len(hit):
                        share = self.chances[piece[hit]] * after[start + length, hit]
                        after[start, hit] += share
                        share = share * before[start, hit]
                        for k in range(len(self.languages)):
                            expected[:, k] += np.bincount(piece[hit], share[:, k], len(expected))
        self.chances = expected / expected[:-1].sum(axis=0)
        self.chances[-1] = _UNKNOWN

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability under equal priors."""
        rows = [words_of(t) for t in texts]
        distinct, places = numbered([w for row in rows for w in row])
        scores = self.log_chances(distinct)
        names, sure, end = [], np.zeros(len(texts)), 0
        for i, row in enumerate(rows):
            if not row or not self.languages:
                names.append(UNDETERMINED)
                continue
            start, end = end, end + len(row)
            total = scores[places[start:end]].sum(axis=0)
            best = int(total.argmax())
            names.append(self.languages[best])
            sure[i] = 1 / np.exp(total - total[best]).sum()
        return names, sure


def learn_languages(
    docs: DataFrame, model_file: str, text: str = "text", lang: str = "lang", sample_texts: int = SAMPLE_TEXTS
) -> LanguageModel:
    """Learn a model from at most ``sample_texts`` distinct whole texts per language of ``docs``.

    The sample is the texts with the smallest hashes, so it doesn't depend on
    the order of the rows.  Rows without a text or a language are not used.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    labelled = labelled.withColumn("hash", F.xxhash64("text"))
    chosen = smallest_hashes(labelled.select("lang", "hash"), "lang", sample_texts)
    chosen = labelled.join(F.broadcast(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"])

    def count(batches):
        for batch in batches:
            for text_, lang_ in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, n = np.unique(np.array(words_of(text_), dtype=object), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang_] * len(words), pa.string()), pa.array(words, pa.string()), pa.array(n)], ["lang", "word", "n"])

    counted = chosen.select("text", "lang").mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    table = counted.toPandas().sort_values(["lang", "word"])
    model = LanguageModel(Pieces(model_file), sorted(table["lang"].unique()))
    if len(table):
        wide = table.pivot(index="word", columns="lang", values="n").fillna(0)
        for _ in range(_ROUNDS):
            model.learn(list(wide.index), wide.to_numpy(float))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the model's probability of that language.

    A null text, or one without a letter, gets ``und`` and score 0.  Texts of
    any length are scored whole; equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def annotate(texts: pa.StringArray) -> list[pa.Array]:
        names, sure = shared.value.predict(texts.to_pylist())
        return [pa.array(names, pa.string()), pa.array(sure)]

    return with_text_columns(docs, text, "lang_pred string, score double", annotate, keep)


def with_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a letter."""

    def annotate(texts: pa.StringArray) -> list[pa.Array]:
        return [pa.array([bool(words_of(t)) for t in texts.to_pylist()], pa.bool_())]

    return with_text_columns(docs, text, "has_words boolean", annotate).where("has_words").drop("has_words")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    model = learn_languages(docs.where(~F.col("held_out")), tokenizer_path("piece_bpe_32k.model"))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])
