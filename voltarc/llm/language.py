"""Language identification: sparse multinomial logistic regression on TF-IDF weights of character n-grams.

The model is trained with follow-the-regularised-leader and elastic-net
penalties, which leaves most weights at zero, and its confidence is calibrated
with a temperature on rows that it was not trained on. Document frequencies come
from all rows it may learn from; the weights from a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import table_path
from .text import SMALL_BLOCK_BYTES, text_blocks

FEATURES = 1 << 15
#: Term frequencies are shares of a text's n-grams; this brings them to a handy size.
_SCALE = 50.0
_LETTER = np.array([chr(c).isalpha() or c >= 0x250 for c in range(0x251)])


def _ngrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, 3: the feature of the n-gram at every character of the lower-cased texts, and its text's row.

    What is no letter counts as a blank. Texts are padded, so that none depends on its neighbour.
    """
    texts = [(t or "").lower() for t in texts]
    codes = np.frombuffer(("  ".join(texts) + "  ").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_LETTER[np.minimum(codes, 0x250)], codes, np.uint32(0x20))
    lengths = np.array([[len(t), 2] for t in texts]).ravel()
    rows = np.repeat(np.array([[k, len(texts)] for k in range(len(texts))]).ravel(), lengths)  # padding goes to a row of its own
    value = np.zeros(len(codes), np.uint32)
    for n in range(3):
        value = value * np.uint32(0x01000193) + np.r_[codes[n:], np.full(n, 0x20, np.uint32)] + np.uint32(n + 1)
        yield ((value ^ (value >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(17), rows


def _counts(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The features of each text and their shares of its n-grams."""
    features, rows = (np.concatenate(x) for x in zip(*_ngrams(texts)))
    pairs, counts = np.unique(rows * FEATURES + features, return_counts=True)
    cuts = np.searchsorted(pairs, np.arange(len(texts) + 1) * FEATURES)
    return [(pairs[a:b] % FEATURES, counts[a:b] / max(1, counts[a:b].sum())) for a, b in zip(cuts, cuts[1:])]


@dataclass
class LanguageModel:
    """``weights`` of each feature (TF-IDF factors included) for each of ``languages``, and the calibrated temperature."""

    languages: list[str]
    weights: np.ndarray
    temperature: float

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text, and its probability."""
        count = len(texts)
        logits, total = np.zeros((count, len(self.languages))), np.zeros(count)
        for features, rows in _ngrams(texts):
            total += np.bincount(rows, minlength=count + 1)[:count]
            for k in range(len(self.languages)):
                logits[:, k] += np.bincount(rows, self.weights[k][features], count + 1)[:count]
        share = _softmax(logits / np.maximum(total, 1)[:, None] / self.temperature)
        return share.argmax(1), share.max(1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_weights(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, epochs: int = 4, rate: float = 0.5,
                l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Follow-the-regularised-leader over (class, features, values); per class, a weight for each feature."""
    z, n = np.zeros((classes, FEATURES)), np.zeros((classes, FEATURES))
    weigh = lambda z, n: np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            label, features, values = rows[k]
            w = weigh(z[:, features], n[:, features])
            error = _softmax(w @ values) - (np.arange(classes) == label)
            g = error[:, None] * values
            grown = n[:, features] + g * g
            z[:, features] += g - (np.sqrt(grown) - np.sqrt(n[:, features])) / rate * w
            n[:, features] = grown
    return weigh(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss, by golden-section search between 0.05 and 20."""
    if not len(labels):
        return 1.0
    loss = lambda t: -np.log(_softmax(logits / np.exp(t))[np.arange(len(labels)), labels] + 1e-12).mean()
    low, high, g = np.log(0.05), np.log(20.0), (5**0.5 - 1) / 2
    for _ in range(40):
        a, b = high - g * (high - low), low + g * (high - low)
        low, high = (low, b) if loss(a) < loss(b) else (a, high)
    return float(np.exp((low + high) / 2))


def count_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the batches each n-gram feature occurs: ``feature`` and ``n``."""
    total = np.zeros(FEATURES, np.int64)
    for rows, _, _ in text_blocks(batches, limit=SMALL_BLOCK_BYTES):
        grams = _ngrams(rows.column("text").to_pylist())
        if rows.num_rows < 500:
            seen = np.zeros((rows.num_rows + 1, FEATURES), bool)
            for features, of in grams:
                seen[of, features] = True
            total += seen[:-1].sum(0)
        else:  # many short texts
            pairs = np.unique(np.concatenate([of * FEATURES + features for features, of in grams]))
            total += np.bincount(pairs[pairs < rows.num_rows * FEATURES] % FEATURES, minlength=FEATURES)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["feature", "n"])


def document_frequencies(texts: DataFrame) -> DataFrame:
    """In how many texts each n-gram feature occurs: ``feature`` and ``n``."""
    return texts.select("text").mapInArrow(count_texts, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame, sample_rows: int = 2000) -> LanguageModel | None:
    """Learns from ``text`` and ``lang``; None without any label.

    The weights are fitted on about ``sample_rows`` rows, evenly over the
    languages and chosen by a hash of the text; a quarter of them set the temperature instead.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    frequencies = document_frequencies(labelled).toPandas()
    idf = np.full(FEATURES, np.log(1.0 + sum(sizes.values())) + 1)
    idf[frequencies["feature"]] -= np.log(1.0 + frequencies["n"])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, sample_rows / len(sizes) / n * (1 << 20))))
    chosen = labelled.where(place < share[F.col("lang")])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_blocks(batches, limit=SMALL_BLOCK_BYTES):
            found = _counts(rows.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([rows.column("lang"), pa.array([f.astype(np.int32) for f, _ in found], pa.list_(pa.int32())),
                                              pa.array([v.astype(np.float32) for _, v in found], pa.list_(pa.float32()))], ["lang", "features", "shares"])

    sample = chosen.mapInArrow(weigh, "lang string, features array<int>, shares array<float>").toArrow().sort_by("lang").to_pydict()
    rows = [(languages.index(k), np.array(f, np.int64), np.array(v) * idf[f] * _SCALE) for k, f, v in zip(*sample.values()) if f]
    rows.sort(key=lambda r: (r[0], len(r[1]), r[1].tolist()))  # the same order whatever the partitions
    held = rows[::4]
    weights = fit_weights([r for k, r in enumerate(rows) if k % 4], len(languages))
    temperature = fit_temperature(np.array([weights[:, f] @ v for _, f, v in held]), np.array([r[0] for r in held]))
    return LanguageModel(languages, (weights * idf * _SCALE).astype(np.float32), temperature)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to all columns of ``docs`` but ones of these names.

    A text that is null or has no letter gets ``und`` and 0, and so does every text without a model.
    """
    docs = docs.drop("lang_pred", "score")
    names = docs.columns
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_blocks(batches, limit=SMALL_BLOCK_BYTES):
            texts = rows.column("text").to_pylist()
            known = np.array([sent.value is not None and t is not None and any(map(str.isalpha, t)) for t in texts], bool)
            best, score = sent.value.predict(texts) if known.any() else (np.zeros(len(texts), int), np.zeros(len(texts)))
            labels = [sent.value.languages[b] if k else "und" for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(labels, pa.string()), pa.array(np.where(known, score, 0.0))], [*names, "lang_pred", "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "lang_pred string, score double"])
    return docs.mapInArrow(predict, schema)


def held_out(docs: DataFrame) -> DataFrame:
    """Marks a fifth of the documents, by a checksum of ``doc_id``, that no model may learn from. Null ids are not held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return docs.withColumn("held_out", F.coalesce(fold == 0, F.lit(False)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out ones."""
    docs = held_out(spark.read.parquet(table_path(folder, "documents")))
    return identify(docs.select("doc_id", "held_out", "text"), train(docs.where("not held_out"))).drop("text")
