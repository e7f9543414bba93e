"""The stages take effect and keep clean documents."""

import os

import corpus_pipeline


def test_stages_take_effect(spark, odd_dir):
    documents = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    docs, counts = documents, [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == documents.columns
        docs = docs.cache()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > counts[0] / 2
    assert docs.where("text LIKE '%<EMAIL>%'").count() > 0
    assert docs.where("n_chars != length(text)").count() == 0
    encoded = corpus_pipeline.run(spark, odd_dir)
    assert encoded.count() == counts[-1]
    texts = sorted((str(r.doc_id), r.text or "") for r in docs.select("doc_id", "text").collect())
    assert sorted((str(r.doc_id), r.text) for r in encoded.select("doc_id", "text").collect()) == texts
