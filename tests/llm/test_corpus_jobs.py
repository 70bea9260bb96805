"""Tests for the corpus pipeline and for behaviour shared by all corpus jobs."""

import inspect

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarterbell.llm import corpus, queries
from quarterbell.llm.batches import iter_slices
from quarterbell.llm.samples import SampleSize, in_fold, draw_labelled_sample
from quarterbell.llm.simhash import find_near_duplicate_groups
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_document_table,
    documents,
    make_labels_df,
    prose,
    table_rows,
)
from tests.support import assert_same_rows

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
} | {"pipeline": corpus_pipeline.run}
TABLES = ("documents", "labels", "embeddings", "pages")
CONFLICTING_COLUMNS = (
    "score label key row count size fingerprint ids words votes held_out slot".split()
)


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{data_dir}/{name}.parquet")[:0], folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    """Write synthetic tables with nulls, duplicates, conflicting column names and invalid UTF-8."""
    folder = tmp_path_factory.mktemp("awkward")
    texts = [
        text and text.encode() for text in [*EDGE_CASE_TEXTS, *map(prose, range(20))]
    ]
    texts = pa.array([*texts, b"bad \xff\xc3 bytes", texts[-1], texts[-1]]).view(
        pa.string()
    )
    ids = [None, *range(len(texts) - 3), 99, 99]
    extra_cols = {
        name: [None, "x", "y"] * (len(ids) // 3)
        for name in ["lang", "url", *CONFLICTING_COLUMNS]
    }
    docs = make_document_table(texts, ids, **extra_cols)
    labels = [1, None, 0] * (len(ids) // 3)
    vectors = pa.array([[1.0, 2.0], None, [3.0, -1.0]] * (len(ids) // 3))
    tables = {
        "documents": docs,
        "labels": pa.table(
            {"doc_id": ids, "quality": labels, "toxic": labels[::-1], **extra_cols}
        ),
        "embeddings": pa.table({"vec_id": ids, "embedding": vectors, **extra_cols}),
        "pages": docs.rename_columns({"doc_id": "page_id", "text": "html"}),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, side_by_side, name):
    assert side_by_side(lambda name: JOBS[name](spark, empty_dir).collect()) == []


@pytest.mark.parametrize("name", JOBS)
def test_returns_results_for_all_dirty_rows(spark, awkward_dir, side_by_side, name):
    rows = side_by_side(lambda name: JOBS[name](spark, awkward_dir).collect())
    n_rows = pq.read_metadata(f"{awkward_dir}/documents.parquet").num_rows
    if name in ("embedding_neighbours", "pipeline"):
        assert rows
    else:
        assert sum(row.asDict().get("start", 0) == 0 for row in rows) == n_rows


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filter_stages_preserve_schema_and_row_values(
    spark, awkward_dir, side_by_side, name
):
    docs_df = corpus.read_table(spark, awkward_dir, "documents")
    filtered_df = side_by_side(
        lambda name: dict(corpus_pipeline.STAGES)[name](spark, docs_df, awkward_dir)
    )
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and filtered_df.exceptAll(docs_df).isEmpty()
    )


def test_each_stage_processes_previous_stage_output(spark, data_root, output_dir):
    data_dir = str(data_root / "sf0.1")
    corpus_pipeline.run(spark, data_dir, output_dir)
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    quality_ids, non_toxic_ids, deduped_ids, packed_ids = (
        {id for (id,) in df.select("doc_id").collect()} for df in stage_dfs
    )
    assert quality_ids > non_toxic_ids > deduped_ids == packed_ids
    assert deduped_ids == {
        row.component_id for row in find_near_duplicate_groups(stage_dfs[1]).collect()
    }
    labels = table_rows(data_dir, "labels")

    def retention_rate(input_ids, output_ids, label, value):
        matching_ids = {
            row["doc_id"] for row in labels if row[label] == value
        } & input_ids
        return len(matching_ids & output_ids) / len(matching_ids)

    all_ids = {row["doc_id"] for row in labels}
    assert retention_rate(all_ids, quality_ids, "quality", 1) > 0.99
    assert retention_rate(all_ids, quality_ids, "quality", 0) < 0.02
    assert retention_rate(quality_ids, non_toxic_ids, "toxic", 0) > 0.99
    assert retention_rate(quality_ids, non_toxic_ids, "toxic", 1) < 0.05


@pytest.mark.parametrize(
    "job, label, fold",
    [
        (queries.quality_scores, "quality", corpus.QUALITY_HOLDOUT_FOLD),
        (queries.toxicity_scores, "toxic", corpus.TOXICITY_HOLDOUT_FOLD),
    ],
)
def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, data_dir, tmp_path, job, label, fold
):
    flipped_label = F.when(in_fold(*fold), 1 - F.col(label)).otherwise(F.col(label))
    labels_df = corpus.read_table(spark, data_dir, "labels").withColumn(
        label, flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = corpus.read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_df.repartition(11).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        job(spark, str(tmp_path)).collect(), job(spark, data_dir).collect()
    )


def test_sample_respects_limits_and_deduplicates_texts(spark):
    docs_df = documents(spark, ["copy"] * 50 + [f"{i:04d}" for i in range(50)])
    labels_df = make_labels_df(spark, [0, 1] * 50)
    all_rows = draw_labelled_sample(docs_df, labels_df, SampleSize()).collect()
    assert len(all_rows) == 51 and [
        row.label for row in all_rows if row.text == "copy"
    ] == [0.5]
    for limits in (SampleSize(texts=10), SampleSize(bytes=43)):
        assert (
            sorted(draw_labelled_sample(docs_df, labels_df, limits).collect())
            == sorted(all_rows)[:10]
        )


def test_slices_are_bounded_and_cover_all_values():
    values = pa.array(["", "abc", "de", "", "x" * 50, "f", ""])
    chunks = [values[chunk_slice].to_pylist() for chunk_slice in iter_slices(values, 4)]
    assert sum(chunks, []) == values.to_pylist()
    assert all(len("".join(chunk[:-1])) <= 4 for chunk in chunks)
