"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors over hashed character n-grams.  Document frequencies cover all
labelled documents; the regression is fitted with follow-the-regularised-leader updates,
whose L1 part leaves most weights exactly zero and whose L2 part keeps the others small.  A
temperature fitted on labelled documents that the updates did not see turns scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.staging import corpus_table, slices, staged

UNKNOWN = "und"
FEATURES = 1 << 15
ORDERS = 3
#: Labelled documents that the regression is fitted on, about this many per language.
FIT_ROWS = 1500
EPOCHS = 2
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.05
TEMPERATURES = np.geomspace(0.05, 20, 80)
#: Documents under this probability fit no learnt language.  Short texts full of numbers and
#: addresses stay above it.
ACCEPT_SCORE = 0.3
_MIX = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


def gram_counts(text: str) -> np.ndarray:
    """Counts of the text's character 1-grams to 3-grams per hash bucket."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(FEATURES, np.float32)
    rolling = np.zeros(len(points), np.uint32)
    for order in range(min(ORDERS, len(points))):
        rolling = (rolling[:len(points) - order] ^ (points[order:] + np.uint32(order + 1))) * _MIX[order]
        rolling ^= rolling >> np.uint32(15)
        counts += np.bincount(rolling % np.uint32(FEATURES), minlength=FEATURES)
    return counts


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        vector = _unit(gram_counts(text), self.idf)
        scores = (vector[self.active] @ self.weights + self.bias) / self.temperature
        odds = np.exp(scores - scores.max())
        best = int(np.argmax(odds))
        return self.languages[best], float(odds[best] / odds.sum())


def _unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = np.log1p(counts) * idf
    return vector / max(float(np.sqrt(vector @ vector)), 1e-9)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of ``docs`` each n-gram bucket occurs, and the number of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(FEATURES, np.int64), 0
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                found += gram_counts(text) > 0
                rows += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES)), pa.array(np.append(rows, found))],
                                         ["bucket", "docs"])

    sums = (docs.select("text").mapInArrow(run, "bucket long, docs long").groupBy("bucket")
            .agg(F.sum("docs").alias("docs")).toPandas())
    frequencies = np.zeros(FEATURES + 1, np.int64)
    frequencies[sums["bucket"].to_numpy(np.int64) + 1] = sums["docs"].to_numpy(np.int64)
    return frequencies[1:], int(frequencies[0])


def fit_weights(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
                epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray]:
    """Follow the regularised leader over sparse rows (buckets, values); the last bucket is
    the bias, which is not penalised."""
    z, squares = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))
    lasso = np.full((FEATURES + 1, 1), L1)
    lasso[-1] = 0

    def leader(at):
        held = z[at]
        pull = np.sign(held) * np.maximum(np.abs(held) - lasso[at], 0)
        return -pull / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)

    order = np.random.default_rng(5).permutation(len(vectors))
    for i in np.tile(order, epochs):
        at, values = vectors[i]
        weights = leader(at)
        scores = values @ weights
        odds = np.exp(scores - scores.max())
        odds /= odds.sum()
        odds[labels[i]] -= 1
        gradient = values[:, None] * odds[None, :]
        grown = squares[at] + gradient ** 2
        z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / ALPHA * weights
        squares[at] = grown
    weights = leader(slice(None))
    return weights[:-1], weights[-1]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on held-back rows."""
    if not len(scores):
        return 1.0

    def loss(t: float) -> float:
        scaled = scores / t
        top = scaled.max(axis=1)
        return float(np.mean(top + np.log(np.exp(scaled - top[:, None]).sum(axis=1))
                             - scaled[np.arange(len(labels)), labels]))

    return float(min(TEMPERATURES, key=loss))


def _fit_sample(labelled: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` different texts of each language, and never more than twice as many, chosen
    by a hash of the text, with ``late`` marking the fifth that calibrates."""
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    drawn = labelled.join(F.broadcast(sizes), "lang").where(draw < F.lit(rows) / F.col("rows")).select("text", "lang").distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    return (drawn.withColumn("place", place).where(F.col("place") <= 2 * rows)
            .select("text", "lang", (F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(5)) == 0).alias("late")))


def train_language_model(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Model of the languages in ``labelled`` (text, lang); rows with a null are left out.

    The fit itself runs in one task on the bounded sample; only its sparse weights return.
    """
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")
    frequencies, rows = document_frequencies(labelled)
    idf = np.log((1 + rows) / (1 + frequencies)).astype(np.float32) + 1
    sample = staged(_fit_sample(labelled, fit_rows), "language-sample")
    languages = sorted(r.lang for r in sample.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], idf, np.empty(0, np.int64), np.empty((0, 0)), np.empty(0), 1.0)

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["text", "lang"], kind="stable")
        labels = np.searchsorted(languages, frame["lang"].to_numpy(str))
        vectors = []
        for text in frame["text"]:
            unit = _unit(gram_counts(text), idf)
            at = np.flatnonzero(unit)
            vectors.append((np.append(at, FEATURES), np.append(unit[at], 1.0)))
        late = frame["late"].to_numpy(bool)
        early = np.flatnonzero(~late) if not late.all() else np.arange(len(late))
        weights, bias = fit_weights([vectors[i] for i in early], labels[early], len(languages))
        held = np.flatnonzero(late)
        scores = np.array([vectors[i][1][:-1] @ weights[vectors[i][0][:-1]] + bias for i in held])
        active = np.flatnonzero(np.any(weights != 0, axis=1))
        return pd.DataFrame({"bucket": [*active, -1, -2],
                             "weights": [*weights[active], bias, [fit_temperature(scores, labels[held])]]})

    fitted = (sample.withColumn("model", F.lit(0)).groupBy("model").applyInPandas(fit, "bucket long, weights array<double>")
              .toPandas().sort_values("bucket"))
    values = fitted["weights"].tolist()
    return LanguageModel(languages, idf, fitted["bucket"].to_numpy(np.int64)[2:],
                         np.array(values[2:], np.float32).reshape(-1, len(languages)),
                         np.array(values[1], np.float32), float(values[0][0]))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds lang_pred and score to ``docs`` from its text alone, which comes first."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]
    kinds = dict(docs.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in ["text", *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [sent.value.predict(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["text", *names, "lang_pred", "score"])

    return docs.select("text", *names).mapInArrow(run, f"{schema}, lang_pred string, score double")


def held_out() -> Column:
    """The quarter of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = corpus_table(spark, folder)
    model = train_language_model(docs.where(~held_out()))
    found = predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised; texts without letters and texts that fit no
    learnt language go.  Where no document has a language to learn from, all stay."""
    model = train_language_model(docs.where(~held_out()))
    if not model.languages:
        return docs
    own = {c: f"_own_{c}" for c in ("lang_pred", "score") if c in docs.columns}
    found = predict_languages(docs.withColumnsRenamed(own), model)
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= ACCEPT_SCORE)
    return found.where(known).drop("lang_pred", "score").withColumnsRenamed({v: k for k, v in own.items()}).select(*docs.columns)
