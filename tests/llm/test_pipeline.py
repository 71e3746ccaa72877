"""End-to-end tests for the corpus pipeline on sample, edge-case and empty data."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from registrail.llm.corpus import read_table
from registrail.sources.datasets import get_table_path
from registrail.sources.scratch import materialize
from tests.llm.corpora import DOCUMENTS
from tests.support import create_arrow_table, to_multiset, read_table_rows


def collect_stage_results(spark, df, data_dir):
    """Return the input and each stage's output, verifying that retained rows are unmodified."""
    results = {"input": df.toArrow()}
    for name, stage in corpus_pipeline.STAGES:
        stage_input = df.toArrow()
        df = materialize(stage(spark, df, data_dir))
        results[name] = stage_output = df.toArrow()
        if name == "packing":
            first_chunks = (
                chunk for chunk in stage_output.to_pylist() if chunk["start"] == 0
            )
            assert to_multiset(first_chunks, ["doc_id"]) == to_multiset(
                stage_input, ["doc_id"]
            )
        else:
            assert stage_output.column_names == stage_input.column_names
            assert to_multiset(stage_output).keys() <= to_multiset(stage_input).keys()
    return results


def test_every_stage_takes_effect(spark, sample_dir):
    results = collect_stage_results(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )
    ids = {name: set(table["doc_id"].to_pylist()) for name, table in results.items()}
    assert (
        ids["input"]
        > ids["quality"]
        > ids["exact_dedup"]
        > ids["near_dedup"]
        > ids["mixing"]
    )
    assert len(results["mixing"]) > len(ids["mixing"])
    high_quality_ids = {
        label["doc_id"]
        for label in read_table_rows(sample_dir, "labels")
        if label["quality"]
    }
    assert len(high_quality_ids - ids["quality"]) < 0.02 * len(high_quality_ids)


def test_handles_edge_case_documents(spark, odd_docs, small_dir):
    assert len(collect_stage_results(spark, odd_docs, small_dir)["packing"])


@pytest.mark.parametrize("rows", [[], [dict.fromkeys(DOCUMENTS.names)] * 3])
def test_handles_empty_and_all_null_input(spark, small_dir, tmp_path, rows):
    pq.write_table(
        create_arrow_table(rows, DOCUMENTS), get_table_path(tmp_path, "documents")
    )
    pq.write_table(
        pq.read_table(get_table_path(small_dir, "labels")),
        get_table_path(tmp_path, "labels"),
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [(chunk.doc_id, chunk.ids) for chunk in chunks] == [(None, b"\2\0\0\0")][
        : len(rows)
    ]
