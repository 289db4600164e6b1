"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockcast.storage import materialize_table
from tests.compare import index_by_key, collect_records
from tests.llm.samples import make_documents_df, has_extra_columns, read_parquet_records


@pytest.fixture
def write_corpus(spark, small_dir, tmp_path):
    def write(rows):
        docs_df = make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        shutil.copy(f"{small_dir}/benchmark.parquet", tmp_path)
        return docs_df

    return write


def test_each_stage_handles_its_injected_documents(
    spark, small_dir, tmp_path, write_corpus
):
    rows = [
        tuple(row.values())[:4] for row in read_parquet_records(small_dir, "documents")
    ]
    english_words = " ".join(text for _, text, lang, _ in rows if lang == "en").split()[
        ::-7
    ]
    clean_text, contaminated_text, secret_prefix = (
        " ".join(filter(str.isalpha, english_words[n::3][:400])) for n in range(3)
    )
    injected_docs = {
        1000: clean_text,
        1001: "12 34 ...",
        1002: None,
        1003: clean_text,
        1004: f"{clean_text} the end",
        1005: f"{contaminated_text} {read_parquet_records(small_dir, 'benchmark')[0]['text']}",
        # This is a fake password used only for testing.
        1006: f"{secret_prefix} password=madeup123",
    }
    edge_case_rows = [
        (None, "", None, None),
        (None, " ".join(filter(str.isalpha, english_words * 30)), "en", None),
    ]
    docs_df = write_corpus(
        rows
        + edge_case_rows
        + [(n, text, None, None) for n, text in injected_docs.items()] * 2
    )

    retained_ids_by_stage = []
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_table(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == expected_dtypes
        retained_ids_by_stage.append(
            {row["doc_id"] for row in collect_records(docs_df)} & injected_docs.keys()
        )
    assert retained_ids_by_stage == [
        {1000, 1003, 1004, 1005, 1006},
        {1000, 1005, 1006},
        *[{1000, 1006}] * 2,
    ]
    retained_docs = index_by_key(collect_records(docs_df), "doc_id")
    assert (retained_docs[1000]["text"], retained_docs[1006]["text"]) == (
        clean_text,
        f"{secret_prefix} password=[SECRET]",
    )
    assert all(row["n_chars"] == len(row["text"]) for row in retained_docs.values())
    assert (
        len(retained_docs) > 0.75 * len(rows)
        and retained_docs[None]["n_chars"] > 500_000
    )

    mix = collect_records(corpus_pipeline.run(spark, str(tmp_path)))
    assert sorted(row["position"] for row in mix) == list(range(1, len(mix) + 1))
    assert len(index_by_key(mix, "doc_id", "epoch")) > len(retained_docs)
    assert all(
        has_extra_columns(row) and row["text"] == retained_docs[row["doc_id"]]["text"]
        for row in mix
    )


def test_final_stages_allow_missing_length_column_and_preserve_input_columns(spark):
    conflicting_columns = dict.fromkeys(("epoch", "position", "taken"), "own")
    # This is a fake password used only for testing.
    docs_df = make_documents_df(spark, [(1, "a password=madeup123")])
    docs_df = docs_df.withColumns(
        {name: F.lit(value) for name, value in conflicting_columns.items()}
    )
    for _, stage in corpus_pipeline.STAGES[-2:]:
        docs_df = stage(spark, docs_df, "")
    rows = collect_records(docs_df.orderBy("mix_position"))
    assert [row["mix_taken"] for row in rows] == [2, 1]
    assert all(
        row.items() >= {**conflicting_columns, "text": "a password=[SECRET]"}.items()
        for row in rows
    )


def test_empty_corpus_produces_empty_mix(spark, tmp_path, write_corpus):
    write_corpus([])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
