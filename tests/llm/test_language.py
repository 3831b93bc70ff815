"""Held-out accuracy of the language model, and odd rows."""

import tracemalloc

import numpy as np
import pyarrow as pa

from voltarc.llm.language import count_texts, document_languages, fit_temperature, held_out, identify, train


def test_held_out_accuracy(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, small_folder).join(docs, "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == docs.count() and len(held) > 20
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [(k, "the cat and the dog " * 3, "en", 0.5) for k in range(30)] + [(k, "der Hund und die Katze " * 3, "de", 0.5) for k in range(30, 60)]
    docs = spark.createDataFrame([*rows, (None, None, "en", 0.1), (61, "12 ?", None, 0.1), (62, "", "de", 0.1), (63, "und die " * 50000, None, 0.1), (63, "und die " * 50000, None, 0.1)],
                                 "doc_id long, text string, lang string, score double")
    model = train(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, model).collect()}
    assert got[None] == got[61] == got[62] == ("und", 0.0) and got[63][0] == "de" and got[0][0] == "en"
    assert train(docs.limit(0)) is None and identify(docs.limit(0), model).count() == 0
    assert {r.lang_pred for r in identify(docs, None).collect()} == {"und"}
    assert held_out(docs).where("held_out").count() > 0


def test_temperature_softens_wrong_confidence():
    logits = np.array([[4.0, 0.0]] * 10)
    assert fit_temperature(logits, np.array([0] * 7 + [1] * 3)) > 3


def test_counting_needs_little_memory_whatever_the_batch():
    batch = pa.RecordBatch.from_pydict({"text": [f"{k} the cat and the dog " * 80 for k in range(3000)]})
    tracemalloc.start()
    try:
        (counts,) = count_texts([batch])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert max(counts.column("n").to_pylist()) == 3000
    assert peak < 64 << 20
