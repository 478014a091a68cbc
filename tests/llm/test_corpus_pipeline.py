"""End-to-end test on a synthetic corpus: every pipeline stage takes effect, and clean documents pass through."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.made_up import CONFLICTING_COLUMNS, in_any_order, generate_text


def test_removes_injected_defects_at_expected_stages(spark, tmp_path, monkeypatch):
    benchmark_item = generate_text("item", 30)
    passage = generate_text("passage", 60)
    clean = [(doc_id, generate_text(doc_id, 80 + doc_id)) for doc_id in range(40)]
    clean += [
        (40, f"{generate_text(40, 60)} {passage}"),
        (41, generate_text(41, 20_000)),
        (None, generate_text(42, 70)),
    ]
    low_quality = [
        (50, None),
        (51, ""),
        (52, generate_text(52, 90).replace(" ", "### ")),
    ]
    duplicates = [clean[0], (60, clean[1][1]), (61, clean[41][1] + " Indeed.")]
    partial_duplicate = (70, f"{generate_text(70, 60)}\n{passage}")
    excerpt = (71, passage)
    contaminated = (80, f"{generate_text(80, 60)} {benchmark_item}")
    rows = [*clean, *low_quality, *duplicates, partial_duplicate, excerpt, contaminated]
    documents = {
        "doc_id": [doc_id for doc_id, _ in rows],
        "text": [text for _, text in rows],
        "lang": ["xx" if doc_id else None for doc_id, _ in rows],
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": [text and len(text) or None for _, text in rows],
    } | {
        name: ["mine"] * len(rows)
        for name in (*CONFLICTING_COLUMNS, "kept_bytes", "others")
    }
    pq.write_table(pa.table(documents), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_item]}),
        tmp_path / "benchmark.parquet",
    )

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, data_dir):
            assert docs.columns == list(documents)
            stage_inputs.append(docs.collect())
            return stage(spark, docs, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()

    trimmed = (70, f"{generate_text(70, 60)}\n")
    later_stage_defects = [partial_duplicate, excerpt, contaminated]
    expected = [
        rows,
        clean + duplicates + later_stage_defects,
        clean + later_stage_defects,
        [*clean, trimmed, contaminated],
        [*clean, trimmed],
    ]
    assert [
        in_any_order(row[:2] for row in stage_rows) for stage_rows in stage_inputs
    ] == list(map(in_any_order, expected))
    assert all(
        row.n_chars == len(row.text) and row.kept_bytes == "mine"
        for row in stage_inputs[-1]
    )
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected[-1]
    ]
    assert in_any_order(
        (row.doc_id, row.decoded_sha256) for row in encoded
    ) == in_any_order(digests)
    assert all(len(row.packed_ids) == 4 * row.n_tokens > 0 for row in encoded)
