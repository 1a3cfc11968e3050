"""Language identification: accuracy on held-out documents and odd texts."""

from modelyard.llm import language

SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_accuracy(spark, sf001):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    got = language.document_languages(spark, sf001).collect()
    assert sorted(r.doc_id for r in got) == sorted(labels)
    held_out = [r for r in got if r.held_out]
    assert 0.25 < len(held_out) / len(got) < 0.42
    assert sum(r.lang_pred == labels[r.doc_id] for r in held_out) / len(held_out) > 0.95
    assert all(0 <= r.score <= 1 for r in got)
    assert sum(r.accepted for r in got) / len(got) > 0.97


def test_odd_texts_and_labels(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    known = language.learn_dictionaries(docs)
    long = docs.where("lang = 'fr'").first().text * 200
    rows = [(1, None, "fr", "x"), (2, "", None, None), (3, "12 !?_ ½ ①②③", "de", "x"), (4, long, None, None), (4, long, None, None)]
    got = language.identify(spark.createDataFrame(rows, SCHEMA), known)
    assert got.columns == ["doc_id", "text", "lang", "lang_pred", "score", "accepted"]
    assert [(r.doc_id, r.lang_pred, r.accepted) for r in got.orderBy("doc_id").collect()] == [
        (1, "und", False), (2, "und", False), (3, "und", False), (4, "fr", True), (4, "fr", True)]
    assert language.learn_dictionaries(spark.createDataFrame(rows[:3], SCHEMA)) == {}
    assert language.identify(spark.createDataFrame([(1, "text", None, None)], SCHEMA), {}).first().lang_pred == "und"
    assert language.identify(spark.createDataFrame([], SCHEMA), known).count() == 0
