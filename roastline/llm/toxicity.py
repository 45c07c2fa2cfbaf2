"""Toxicity scores from the toxic passages of a text.

Stems of words get log-odds between toxic and other labelled texts, shrunk
towards their overall use by a Dirichlet prior.  A linear scan over a text
finds the maximal segments with a positive sum of log-odds.  The sums of
harmless segments fall off exponentially, so the best of a harmless text follow
an extreme-value law, which turns the best segments of a text into one score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm.batches import column, read_table, smallest_hashes, with_text_columns, workspace
from roastline.llm.language import held_out
from roastline.llm.pieces import numbered

LABELLED_TEXTS = 5000
#: Weight of the prior, in texts, and standard errors taken off a word's log-odds.
_PRIOR_TEXTS, _DOUBT = 20.0, 1.5
#: Taken off every word's log-odds, so that harmless text has a negative sum.
_DRIFT = 0.5
#: Share of harmless texts that may get a score of one half or more.
FALSE_ALARMS = 0.001
#: Bytes that separate words: ASCII other than letters and digits.  Capitals become small letters.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(128)).lower() + bytes(range(128, 256)))


#: Lengths of the stems of a word in bytes, besides the whole word.
_STEMS = range(4, 13)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def stems(word: bytes) -> list[bytes]:
    """The word and its beginnings, so that unseen forms of a known stem still count."""
    return [word, *[word[:n] for n in _STEMS if n < len(word)]]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, as (start, end, sum), in linear time.

    Each new positive run is merged with earlier ones as long as that raises
    the sum.  Every segment remembers the nearest earlier one that starts from
    a lower total, so those in between are never looked at again.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, score in enumerate(scores.tolist()):
        before, total = total, total + score
        if score <= 0:
            continue
        start, low = i, before
        while True:
            # Segments that start from the new one's low point or above can't be joined with it.
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            start, low = found[k][0], found[k][2]
            del found[k:]
        found.append((start, i + 1, low, total, k))
    return [(a, b, high - low) for a, b, low, high, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of telling stems, and what segments harmless texts have: how many per word, and their mean sum."""

    log_odds: dict[bytes, float]
    per_word: float = 1.0
    mean_sum: float = 1.0

    def chance(self, sums: list[float], n_words: int) -> float:
        """The chance that a harmless text of ``n_words`` has segments as good as the best of ``sums``.

        One segment follows the extreme-value law; several together follow the
        law of its ordered sums, and using the best number of them costs a factor.
        """
        best, total = 1.0, 0.0
        for r, value in enumerate(sorted(sums, reverse=True), 1):
            total += value / self.mean_sum - math.log(max(n_words * self.per_word, 1))
            if total <= r:
                break
            log_chance = r * math.log(2) - total + (r - 1) * math.log(total) - math.lgamma(r + 1) - math.lgamma(r)
            best = min(best, -math.expm1(-math.exp(min(log_chance, 0.0))))
        return best

    def find(self, texts: list[bytes | None]) -> list[tuple[int, list[tuple[int, int, float]]]]:
        """The number of words of each text, and its maximal segments as (first word, word after the last, sum)."""
        rows = [words_of(t) for t in texts]
        distinct, places = numbered([w for row in rows for w in row])
        odds = np.array([max(self.log_odds.get(s, 0.0) for s in stems(w)) for w in distinct] or [0.0])[places] - _DRIFT
        out, end = [], 0
        for row in rows:
            start, end = end, end + len(row)
            own = odds[start:end]
            out.append((len(row), segments(own) if (own > 0).any() else []))
        return out

    def assess(self, texts: list[bytes | None]) -> tuple[list[float], list[list[dict]]]:
        """The score of each text, and its significant segments."""
        scores, passages = [], []
        for n_words, found in self.find(texts):
            scores.append(FALSE_ALARMS / (FALSE_ALARMS + self.chance([s for _, _, s in found], n_words)))
            passages.append([{"start": a, "end": b, "sum": s} for a, b, s in found if self.chance([s], n_words) <= FALSE_ALARMS])
        return scores, passages


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", toxic: str = "toxic", labelled_texts: int = LABELLED_TEXTS
) -> ToxicityModel:
    """Learn from at most ``labelled_texts`` distinct whole texts per label, those with the smallest hashes.

    ``labels`` has the column ``toxic``, 0 or 1, per ``doc_id``.  Rows without
    a text or a label are not used.  Only ids and hashes meet the labels; texts
    are fetched for the sample alone.
    """
    given = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text")).where("text IS NOT NULL").withColumn("hash", F.xxhash64("text"))
    known = labels.select(column(doc_id).alias("doc_id"), column(toxic).cast("int").alias("toxic")).where("toxic IN (0, 1)")
    chosen = smallest_hashes(given.select("doc_id", "hash").join(known, "doc_id").select("toxic", "hash"), "toxic", labelled_texts)
    chosen = given.select("text", "hash").join(F.broadcast(chosen), "hash").dropDuplicates(["toxic", "hash"])
    chosen = workspace(docs, "toxicity").stage(chosen.select("text", "toxic"), "labelled")

    def count(batches):
        for batch in batches:
            for value, label in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                held = list({s for w in set(words_of(value)) for s in stems(w)})
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(held), pa.int32()), pa.array(held, pa.binary())], ["toxic", "stem"])

    counted = chosen.mapInArrow(count, "toxic int, stem binary").groupBy("stem").agg(
        F.sum("toxic").cast("double").alias("bad"), F.sum(1 - F.col("toxic")).cast("double").alias("good")
    )
    sizes = {r["toxic"]: r["n"] for r in chosen.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    model = ToxicityModel(telling_stems(counted.where("bad > 2").toPandas(), sizes.get(1, 0), sizes.get(0, 0)))

    def measure(batches):
        for batch in batches:
            for n_words, found in model.find(batch.column(0).cast(pa.binary()).to_pylist()):
                yield pa.RecordBatch.from_pydict({"words": [float(n_words)], "found": [float(len(found))], "sum": [sum((s for _, _, s in found), 0.0)]})

    harmless = chosen.where("toxic = 0").select("text").mapInArrow(measure, "words double, found double, sum double")
    words, found, total = harmless.agg(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in harmless.columns]).first()
    # One more segment than was seen, of a middling sum, keeps small samples on the careful side.
    return ToxicityModel(model.log_odds, (found + 1) / (words + 1), (total + 1) / (found + 1))


def telling_stems(counts: pd.DataFrame, n_bad: int, n_good: int) -> dict[bytes, float]:
    """Log-odds of the stems that mark toxic texts, from the number of toxic (``bad``) and other (``good``) texts that hold each."""
    bad, good = counts["bad"].to_numpy(), counts["good"].to_numpy()
    prior = _PRIOR_TEXTS * (bad + good) / max(n_bad + n_good, 1)
    n_bad, n_good = n_bad + _PRIOR_TEXTS, n_good + _PRIOR_TEXTS
    bad, good = bad + prior, good + prior
    odds = np.log(bad / (n_bad - bad + 1)) - np.log(good / (n_good - good + 1)) - _DOUBT * np.sqrt(1 / bad + 1 / good)
    telling = odds > _DRIFT
    return dict(zip(counts["stem"][telling].map(bytes), odds[telling].tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``passages``, the significant toxic segments.

    A passage has its first word, the word after its last, and the sum of its
    log-odds.  Whole texts are scored; null and empty texts get the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def annotate(texts: pa.StringArray) -> list[pa.Array]:
        scores, passages = shared.value.assess(texts.cast(pa.binary()).to_pylist())
        passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("sum", pa.float64())])
        return [pa.array(scores), pa.array(passages, pa.list_(passage))]

    return with_text_columns(docs, text, "score double, passages array<struct<start: long, end: long, sum: double>>", annotate, keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id"), 5, 0))
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = learn_toxicity(docs.where(~F.col("held_out")), labels)
    scored = score_toxicity(docs, model, keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
