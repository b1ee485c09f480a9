import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_odd_documents_go_through_all_stages(spark, odd_docs, no_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "odd" / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path / "odd")).collect()
    # Wordless texts, copies and near copies are gone; what is left has whole sequences.
    assert {1, 8} <= {r.doc_id for r in rows} <= {1, 8, 9, None}
    assert all(r.length & (r.length - 1) == 0 and len(r.tokens) == 4 * r.length for r in rows)
    no_docs.write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
