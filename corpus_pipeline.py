"""Corpus pipeline: language ID, deduplication, decontamination, secret redaction and mixing."""

from pyspark.sql import DataFrame, SparkSession

from stockcast.llm import (
    decontamination,
    jobs,
    language_id,
    near_duplicates,
    secret_scan,
)
from stockcast.storage import materialize_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, or where no language covers at least half of the words.

    The model is trained on the input's ``lang`` column; unlabelled rows are still classified.
    """
    return language_id.filter_by_language(docs, language_id.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Each null or blank text forms its own cluster. Duplicate rows collapse to one, and all columns
    are preserved.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of an item from the ``benchmark`` table.

    The table is read from ``sf_dir``. Rows are filtered on their text only, and null or empty texts
    are kept. The schema is unchanged.
    """
    return decontamination.drop_contaminated(
        docs, jobs.read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``, if present, for modified texts.

    No rows are dropped. Null and empty texts, duplicate rows and other columns are preserved.
    """
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return secret_scan.redact_secrets(docs, length_column=length_column)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its epoch, position and words used.

    Null and blank texts are excluded, duplicate rows count as separate documents, and all columns
    are preserved.
    """
    return jobs.training_mix(docs).stream()


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output.

    See each operator for its handling of null, empty and very long texts, duplicate rows and extra
    columns. Extra columns pass through to the output, and empty input produces an empty mix.
    """
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
