"""End-to-end tests for the five-stage pipeline. The toxic text and the password are synthetic."""

import corpus_pipeline
from epilake.llm import queries
from epilake.llm.__main__ import main
from tests.llm.support import EDGE_CASE_TEXTS, documents, table
from tests.support import assert_rows_equal


def test_each_stage_processes_previous_stage_output(spark, larger_dir, tmp_path):
    sample = queries.read_table(spark, larger_dir, "documents")
    text = " ".join(f"plain{n}" for n in range(3000))
    injected_texts = {
        5001: "what a pathetic, stupid clown",
        5002: text,
        5003: text,
        5004: text.upper(),
        5005: "log in with password=m4deUpQz7",
    }
    rows = [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_texts.items()
    ]
    docs, stage_outputs = sample.union(spark.createDataFrame(rows, sample.schema)), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == sample.dtypes
        stage(spark, docs, larger_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = {row.doc_id: row for row in docs.collect()}
    dropped_ids = [
        sorted(injected_texts.keys() - rows.keys()) for rows in stage_outputs.values()
    ]
    assert dropped_ids == [[5001], [5001, 5002], *[[5001, 5002, 5004]] * 3]
    redacted = stage_outputs["secret_scan"][5005]
    assert (redacted.text, redacted.n_chars) == ("log in with password=<SECRET>", 29)
    assert stage_outputs["packing"].keys() == stage_outputs["simhash_near_dedup"].keys()
    assert len(stage_outputs["packing"]) > 750


def test_cli_runs_operator(spark, sample_dir, tmp_path):
    main(["exact_copies", sample_dir, str(tmp_path / "result")], spark)
    actual = spark.read.parquet(str(tmp_path / "result"))
    assert_rows_equal(actual, queries.exact_copies(spark, sample_dir).collect())


def run_corpus_pipeline(spark, rows: list[tuple], data_dir):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    table(spark, [], "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    retained_ids = (
        run_corpus_pipeline(spark, EDGE_CASE_TEXTS, tmp_path)
        .filter("start = 0")
        .select("doc_id")
    )
    expected = [2, 4, 6, 8, 8, None, 9, 10, 11, 13, -(2**63), 2**63 - 1]
    assert_rows_equal(retained_ids, [(doc_id,) for doc_id in expected])


def test_empty_input_produces_no_pieces(spark, tmp_path):
    assert run_corpus_pipeline(spark, [], tmp_path).isEmpty()
