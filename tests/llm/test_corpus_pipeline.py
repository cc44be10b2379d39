"""Stages of the corpus pipeline on rows with null and repeated ids.  The texts are made up."""

import numpy as np

import corpus_pipeline


def test_rows_are_dropped_by_their_own_text(spark, tmp_path):
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice([f"w{k}" for k in range(3000)], 60)) for _ in range(6)]
    same, empty_id, other, item, clean, last = texts
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, same), (1, same), (None, empty_id), (None, empty_id), (2, other), (2, clean)], schema)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted([same, empty_id, other, clean])

    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"{last} {item}"), (None, same), (7, f"{other} {item}"), (7, clean)], schema)
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted([same, clean])
