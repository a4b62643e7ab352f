"""Junk, copies, repeated passages and leaks go; clean documents come out as tokens."""

from __future__ import annotations

import corpus_pipeline
from corpus_rows import documents, odd_documents, prose


def test_stages(spark, tmp_path):
    leak, passage = prose(400, 40), prose(401, 80)
    rows = [(5000 + i, prose(900 + i, 120)) for i in range(6)]
    rows += [(5100, rows[0][1]), (5101, rows[1][1].replace(" ", " odd ", 1))]
    rows += [(5200 + i, f"{prose(950 + i, 60)}\n{passage}\n{prose(970 + i, 60)}") for i in range(3)]
    rows += [(5300, f"{prose(990, 80)} {leak} {prose(991, 80)}"), (5400, "Buy | now | " * 60)]
    docs = odd_documents(spark).union(documents(spark, rows))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stage_docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, stage_docs, str(tmp_path))
        assert result.columns == docs.columns, name
        result.write.parquet(f"{tmp_path}/{name}")
        stage_docs = spark.read.parquet(f"{tmp_path}/{name}")
    left = {r.doc_id: r.text for r in stage_docs.collect()}
    assert {i for i in left if i and i >= 5000} == {*range(5000, 5006), 5200, 5201, 5202}
    assert all(left[i] == t for i, t in rows[:6])
    assert all(passage[50:250] not in t for t in left.values())
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id: r.decoded for r in final.collect()} == left
