"""Language identification by sparse multinomial logistic regression.

A text is its TF-IDF-weighted character n-grams (one to three characters,
hashed). The weights are trained with follow-the-regularised-leader and
elastic-net penalties on a bounded sample of labelled documents, and the
probabilities are calibrated with a temperature fitted on a part of the sample
that training does not see. Prediction reads every text whole.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Labelled documents used for training, at most, per language.
SAMPLE_PER_LANGUAGE = 1000
UNDETERMINED = "und"
_BITS = 16
_GRAMS = 3
_CHUNK_CHARS = 1 << 17
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _gram_buckets(text: str) -> list[np.ndarray]:
    """Hash buckets of all n-grams of a lower-cased text, one array per n."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    total, out = np.zeros(len(points), np.uint64), []
    for n in range(_GRAMS):
        total = (total[: len(points) - n] + points[n:] + np.uint64(n + 1)) * _STEP
        total ^= total >> np.uint64(29)
        out.append(((total * _STEP) >> np.uint64(64 - _BITS)).astype(np.int64))
    return out


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets and their share of the text's n-grams."""
    counts = np.bincount(np.concatenate(_gram_buckets(text)), minlength=1 << _BITS)
    found = np.flatnonzero(counts)
    return found, counts[found] / max(counts.sum(), 1)


class LanguageModel:
    """Weights per bucket and language, with the inverse document frequencies folded in."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray, temperature: float):
        self.languages, self.weights, self.bias, self.temperature = languages, weights, bias, temperature

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        total, count = np.zeros(len(self.languages)), 0
        for at in range(0, len(text), _CHUNK_CHARS):
            # The pieces of a very long text overlap by what an n-gram needs.
            for n, buckets in enumerate(_gram_buckets(text[at: at + _CHUNK_CHARS + _GRAMS - 1])):
                buckets = buckets[:_CHUNK_CHARS]
                counts = np.bincount(buckets, minlength=1 << _BITS).astype(np.float32) if len(buckets) > 20_000 else None
                total += counts @ self.weights if counts is not None else self.weights[buckets].sum(axis=0)
                count += len(buckets)
        chances = _softmax((total / count + self.bias) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 4, rate: float = 2.0, l1: float = 1e-4,
          l2: float = 1e-4) -> LanguageModel:
    """Fit on labelled texts; every fifth one only calibrates the temperature."""
    languages = sorted(set(labels))
    order = np.random.default_rng(7).permutation(len(texts))
    features = [_features(texts[i]) for i in order]
    target = np.array([languages.index(labels[i]) for i in order], np.int64)
    documents = np.bincount(np.concatenate([f for f, _ in features]), minlength=1 << _BITS) if features else np.zeros(1)
    idf = np.log((1 + len(texts)) / (1 + documents)) + 1
    fit = [i for i in range(len(features)) if i % 5 or len(features) < 20]
    held = [i for i in range(len(features)) if i % 5 == 0] if len(features) >= 20 else fit

    # FTRL-proximal keeps z (shifted gradient sums) and n (squared gradient sums) per weight; the last row is the bias.
    z, n = (np.zeros(((1 << _BITS) + 1, len(languages))) for _ in range(2))

    def weights(rows: np.ndarray) -> np.ndarray:
        pull = np.sign(z[rows]) * l1 - z[rows]
        return np.where(np.abs(z[rows]) <= l1, 0.0, pull / ((1e-3 + np.sqrt(n[rows])) / rate + l2))

    for _ in range(epochs):
        for i in fit:
            rows = np.append(features[i][0], 1 << _BITS)
            values = np.append(features[i][1] * idf[features[i][0]], 1.0)
            now = weights(rows)
            error = _softmax(values @ now)
            error[target[i]] -= 1
            gradient = values[:, None] * error
            step = (np.sqrt(n[rows] + gradient ** 2) - np.sqrt(n[rows])) / rate
            z[rows] += gradient - step * now
            n[rows] += gradient ** 2
    final = weights(np.arange((1 << _BITS) + 1))
    scaled, bias = (final[:-1] * idf[:, None]).astype(np.float32), final[-1]
    logits = np.array([features[i][1] @ scaled[features[i][0]] + bias for i in held]).reshape(len(held), len(languages))
    rows = np.arange(len(held))
    loss = lambda t: -np.log(_softmax(logits / t)[rows, target[held]] + 1e-12).mean()
    temperature = min(np.geomspace(0.05, 20, 120), key=loss) if held else 1.0
    return LanguageModel(languages, scaled, bias, float(temperature))


def _train_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))), key=str)
    if rows:
        model = train([text for text, _ in rows], [lang for _, lang in rows])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on at most ``per_language`` documents of each language, chosen by a hash of their ids."""
    labelled = (docs.where("doc_id is not null and lang is not null and text is not null")
                .select("doc_id", "lang", F.xxhash64(F.col("doc_id").cast("string")).alias("hash"))
                .withColumn("draw", F.pmod("hash", F.lit(1 << 30)) / float(1 << 30)))
    # A first draw of about four times the sample keeps a large language out of one task; the table has a row a language.
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    chosen = (labelled.join(F.broadcast(sizes), "lang").where(F.col("draw") * F.col("size") <= 4 * per_language)
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id")))
              .where(F.col("place") <= per_language).select("doc_id"))
    # At most per_language ids for each language: small whatever the corpus.
    sample = docs.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi").where("text is not null and lang is not null")
    # A shuffle, so that all tasks read the table and one receives only the sample.
    found = sample.select("text", "lang").repartition(1).mapInArrow(_train_task, "model binary").first()
    if found is None:
        return LanguageModel([], np.zeros((0, 0)), np.zeros(0), 1.0)
    return pickle.loads(found["model"])


def identify_languages(docs: DataFrame, may_learn: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Learn languages from the rows ``may_learn`` marks and predict every text's language.

    ``docs`` needs ``doc_id``, ``text`` and ``lang`` (null where unknown).
    Returns doc_id, lang_pred and score, the calibrated probability of the
    prediction. A text that is null or has no letter is ``und`` with score 0,
    as is every text when there is nothing to learn from. Repeated rows are
    each returned; an empty table gives an empty result.
    """
    model = fit_languages(docs.where(may_learn), per_language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))
