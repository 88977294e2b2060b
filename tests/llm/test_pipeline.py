"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def test_pipeline_applies_all_stages(spark, tmp_path):
    large = [(n, generate_text(n, 150), "en", "large") for n in range(90)]
    small = [(100 + n, generate_text(100 + n, 150), "en", "small") for n in range(10)]
    # Synthetic texts that should be dropped: too short, corrupted, a duplicate ignoring whitespace, a near-duplicate.
    rejected = ["Too short.", generate_text(200, 150).replace(" ", "### ")]
    rejected += [small[0][1].replace(". ", "."), small[1][1].capitalize()]
    rows = (
        large
        + small
        + [(200 + n, text, "en", "small") for n, text in enumerate(rejected)]
        + make_edge_case_rows(1000)
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    doc_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert not doc_counts.keys() & {200, 201, 202, 203, 900, 901, 902, 903, 904}
    assert all(
        doc_counts[doc_id] >= 2 for doc_id in [*range(100, 110), 905, 906, 907, None]
    )
    assert {doc_counts[doc_id] for doc_id in range(90)} == {0, 1}
    assert max(piece.offset + piece.length for piece in pieces) <= 2048


def test_cli_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "packed")])
    assert spark.read.parquet(str(tmp_path / "packed")).collect() == []
