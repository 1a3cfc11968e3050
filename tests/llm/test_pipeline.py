"""The pipeline from documents to sequences, on whole and on odd tables."""

import corpus_pipeline


def staged(spark, docs, root, tmp_path):
    kept = [docs]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path / str(i))
        stage(spark, kept[-1], root).write.parquet(path)
        kept.append(spark.read.parquet(path))
    return kept


def test_stages(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    kept = staged(spark, docs, odd_dir, tmp_path)
    assert all(k.columns == docs.columns for k in kept[:-1])
    sizes = [k.count() for k in kept[:-1]]
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.7 * sizes[0]
    assert kept[-1].select("doc_id").distinct().count() == sizes[-1]


def test_empty_table(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    assert [k.count() for k in staged(spark, docs, sf0001, tmp_path)] == [0] * 6
