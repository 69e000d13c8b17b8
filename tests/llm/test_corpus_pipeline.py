"""End-to-end tests for the five pipeline stages, on a corpus with injected test cases."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hoopline.llm.tables import read_corpus
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    random_text,
    read_rows,
    table,
    with_clashing_columns,
)


@pytest.fixture
def corpus_with(tmp_path, medium_data):
    """Return a factory that writes documents to a folder with the standard labels and benchmark."""

    def write_corpus(documents: list[dict]) -> str:
        schema = pq.read_schema(f"{medium_data}/documents.parquet")
        pq.write_table(
            pa.Table.from_pylist(documents, schema), tmp_path / "documents.parquet"
        )
        for name in ("labels.parquet", "benchmark.parquet"):
            shutil.copyfile(f"{medium_data}/{name}", tmp_path / name)
        return str(tmp_path)

    return write_corpus


def test_each_stage_handles_its_injected_case_and_keeps_edge_case_rows(
    spark, medium_data, output
):
    # The insults and the email address are synthetic test data.
    long_text = random_text(1, 50_000)
    benchmark_text = read_rows(medium_data, "benchmark")[0]["text"]
    rows = [
        (1, f"{random_text(2, 60)} you stupid worthless idiot"),
        (2, long_text),
        (3, f"{long_text} more"),
    ]
    rows += [
        (2, long_text),
        (4, f"{random_text(3, 60)} {benchmark_text}"),
        (5, "write to ada@example.org"),
    ]
    rows += [(6, None), (7, ""), (None, random_text(4, 60))]
    expected_ids_by_stage = [
        {2, 3, 4, 5, 6, 7, None},
        {2, 4, 5, 6, None},
        {2, 5, 6, None},
        {2, 5, 6, None},
    ]
    docs = with_clashing_columns(table(spark, rows), "score", "spans", "n_chars")
    columns = docs.columns
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        stage(spark, docs, medium_data).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
        assert_clashing_columns_preserved(output_rows := docs.collect())
        assert (
            docs.columns == columns
            and {row.doc_id for row in output_rows} == expected_ids
        )
    texts = {row.doc_id: (row.text, row.n_chars) for row in output_rows}
    assert (
        len(output_rows) == 4
        and texts[2] == (long_text, len(long_text))
        and texts[6] == (None, None)
    )
    assert texts[5] == ("write to [EMAIL]", 16)
    packed = corpus_pipeline.pack(spark, docs, medium_data)
    assert {row.doc_id for row in packed.collect()} == set(texts)


def test_run_writes_every_stage_and_packs_remaining_documents(
    spark, medium_data, output
):
    packed = corpus_pipeline.run(spark, medium_data, output)
    stage_outputs = [
        pq.read_table(f"{output}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    ids = [set(stage_output["doc_id"].to_pylist()) for stage_output in stage_outputs]
    assert set(range(1000)) > ids[0] > ids[1] > ids[2] == ids[3] and len(ids[3]) > 700
    assert stage_outputs[-1].column_names == read_corpus(spark, medium_data).columns
    assert not any("@" in text for text in stage_outputs[-1]["text"].to_pylist())
    assert {row.doc_id for row in packed.select("doc_id").collect()} == ids[3]


def test_empty_corpus_returns_no_rows(spark, corpus_with):
    assert corpus_pipeline.run(spark, corpus_with([])).collect() == []
