"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from skyledger.llm import language_id, packing
from skyledger.sources.scratch import materialize
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows

FOOTER = generate_text("footer", 12)


def test_each_stage_processes_previous_stage_output(spark):
    rows = [(n, f"{generate_text(n, 200)}\n{FOOTER}", "xa", "large") for n in range(40)]
    rows += [(n, generate_text(n, 200, "xb"), "xb", None) for n in range(40, 44)]
    rows += [
        (50, None, "xa"),
        (51, "1 2 3"),
        (52, rows[40][1] + " ber"),
        rows[1],
        (None, generate_text("no id", 20_000)),
    ]
    docs, outputs = documents(spark, rows), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    assert (
        id_counts["language_id"]
        == id_counts["line_dedup"]
        == Counter([*range(44), 52, 1, None])
    )
    assert [row.doc_id for row in outputs["line_dedup"] if FOOTER in row.text] == [39]
    assert all(
        row.n_chars == len(row.text) and row.flips == "flips"
        for row in outputs["line_dedup"]
    )
    assert id_counts["simhash_near_dedup"] == Counter([*range(44), None])
    assert id_counts["source_mixing"] != id_counts["simhash_near_dedup"] and set(
        id_counts["source_mixing"]
    ) <= {*range(44), None}
    assert (
        Counter(piece.doc_id for piece in outputs["packing"] if piece.start == 0)
        == id_counts["source_mixing"]
    )


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_build_resumes_and_persists_tokens(spark, tmp_path, monkeypatch):
    rows = [
        (n, generate_text(n, 30 + 9 * n), "xa", "large" if n % 5 else "small")
        for n in range(30)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    data_dir = str(tmp_path)
    output_dir = tmp_path / "built"

    def failing_write(*_):
        return spark.range(1).selectExpr(
            "string(raise_error('storage is full')) AS ids"
        )

    with monkeypatch.context() as failure_patch, pytest.raises(
        Exception, match="storage is full"
    ):
        failure_patch.setattr(packing, "fill_sequences", failing_write)
        corpus_pipeline.build(spark, data_dir, str(output_dir))
    with monkeypatch.context() as resume_patch:
        resume_patch.delattr(language_id, "train")
        packed = corpus_pipeline.build(spark, data_dir, str(output_dir))

    assert all(
        str(output_dir) in path for table in packed for path in table.inputFiles()
    )
    assert_same_rows(
        packing.build_piece_manifest(packed), corpus_pipeline.run(spark, data_dir)
    )
    with pytest.raises(ValueError, match="holds a build"):
        corpus_pipeline.build(
            spark, data_dir, str(output_dir), tokenizer="another.json"
        )
