"""The corpus pipeline from raw documents to packed windows."""

from __future__ import annotations

import importlib
import os
import sys

from made_up_texts import labelled_texts

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def test_stages_take_effect(spark, documents, scratch):
    pipeline = importlib.import_module("corpus_pipeline")
    texts, labels = labelled_texts(300, 5)
    rows = [(1000 + i, t, "en", f"s{i % 3}", 0, "x", 1) for i, t in enumerate(texts)]
    copies = [(5000 + i, *r[1:]) for i, r in enumerate(rows[:50])]
    documents.union(spark.createDataFrame(rows + copies, documents.schema)).withColumnRenamed("size", "my col").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1000 + i, y) for i, y in enumerate(labels)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = [docs]
    for i, (_, stage) in enumerate(pipeline.STAGES):
        stage(spark, kept[-1], scratch).write.parquet(f"{scratch}/{i}")
        kept.append(spark.read.parquet(f"{scratch}/{i}"))
    assert all(k.columns == docs.columns for k in kept[:-1])
    toxic = {1000 + i for i, y in enumerate(labels) if y}
    ids = [{r.doc_id for r in k.select("doc_id").collect()} for k in kept]
    assert len(ids[1] & toxic) <= 5 and len(ids[1] - toxic) >= 200
    assert not any(5000 + i in ids[2] and 1000 + i in ids[2] for i in range(50))
    assert ids[4] == ids[3]
    assert pipeline.run(spark, scratch).count() == kept[-1].count()


def test_empty_tables_give_empty_results(spark, no_documents, scratch):
    pipeline = importlib.import_module("corpus_pipeline")
    no_documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert pipeline.run(spark, scratch).count() == 0
