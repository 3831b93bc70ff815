"""The corpus pipeline on odd rows and on a small table. The credential is made up."""

from corpus_pipeline import STAGES, run


def test_stages_on_odd_rows(spark, small_folder):
    text = "the cat and the dog went to the old house by the river " * 3
    rows = [(1, text, "en", "a", 1, "x"), (2, text, None, "a", 1, "x"), (None, "der Hund und die Katze sind im Haus", "de", None, None, "x"), (3, None, "en", "a", 0, None),
            (4, "12 34", "en", "a", 5, "x"), (5, "the key is token=q7Zr91LmX0pWv3 and the door", "en", "b", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    kept = docs
    for name, stage in STAGES[:-1]:
        kept = stage(spark, kept, small_folder)
        assert kept.columns == docs.columns, name
        assert stage(spark, docs.limit(0), small_folder).count() == 0
    got = {r.doc_id: r for r in kept.collect()}
    assert set(got) == {1, None, 5} and got[5].text == "the key is token=[removed] and the door" and got[5].n_chars == len(got[5].text)
    assert STAGES[-1][1](spark, docs, small_folder).where("not restorable").count() == 0


def test_run(spark, small_folder):
    tokens = run(spark, small_folder)
    assert 0 < tokens.count() < spark.read.parquet(f"{small_folder}/documents.parquet").count()
    assert tokens.where("not restorable or n_tokens = 0").count() == 0
