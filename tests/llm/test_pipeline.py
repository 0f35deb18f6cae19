"""The stages one after another on a small made-up corpus."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline


def test_stages_take_effect(make_docs, prose, tmp_path, spark):
    clean = [(k, prose(150, k), "en", f"src{k % 3}", 1) for k in range(30)]
    near = (40, clean[0][1] + " end", "en", "src0", 1)
    bad = [(50, None, "en", None, None), (51, "", "en", "src0", 0), (52, "again " * 200, "en", "src1", 1), (53, clean[1][1], "en", "src1", 1)]
    make_docs([*clean, near, *bad]).write.parquet(str(tmp_path / "documents.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id for r in docs.collect()}
    ids = {r[0] for r in clean}
    assert kept == {"quality rules": ids | {40, 53}, "exact dedup": ids - {1} | {40, 53}, "near dedup": ids - {1} | {53}}

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} <= kept["near dedup"]
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.n_tokens > 0 for r in out)
    assert os.path.isdir(str(tmp_path / "documents.parquet"))
