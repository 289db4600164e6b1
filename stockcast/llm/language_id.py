"""Word-level and document-level language identification, with support for code-switched text."""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcast.llm import words
from stockcast.llm.crf import Crf
from stockcast.llm.frames import broadcast_model
from stockcast.llm.words import Words
from stockcast.storage import materialize_table

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_GRADES_PER_BIT = 16
_LEXICON_WORDS = 300
_MIN_STEPS = 100
_LEARNING_RATE = 0.1
_TEXTS_PER_STEP = 40
_SPANS_PER_TEXT = 4
_MAX_SPAN_WORDS = 24
_RESULT_SCHEMA = (
    "struct<lang_pred: string, score: double, "
    "segments: array<struct<lang: string, start: long, end: long>>>"
)


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 500,
    words_per_text: int = 100,
    sample_texts: int = 10_000,
    sample_languages: int = 400,
) -> Crf:
    """Train a word-level CRF on rows with a ``text`` and a document-level ``lang`` label.

    The training sample is bounded: at most ``texts_per_language`` distinct texts per language,
    selected by hash, and up to ``words_per_text`` evenly spaced words per text. With many
    languages, the ``sample_texts`` budget is split equally among them. If ``lang`` has more than
    ``sample_languages`` values, as a dirty column may, only those with the most texts are used;
    each adds 0.5 MB. Sampled spans are concatenated into synthetic code-switched texts with known
    word-level labels.

    Rows with a null label or no letters are ignored; if no rows remain, the model has no labels.
    The model does not depend on row order, duplicates or partitioning.
    """
    valid_df = (
        labelled_df.filter(F.isnotnull("lang") & F.col("text").rlike(_LETTER))
        .select(
            "lang", "text", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw")
        )
        .withColumn("grade", F.floor(_GRADES_PER_BIT * F.log2(F.col("draw") + 1.0)))
    )

    def sample_words(texts: pa.Array) -> pa.Array:
        tokens = _tokenize_letters(texts).without_empty()
        lengths = np.diff(tokens.bounds)
        sample_sizes = np.minimum(lengths, words_per_text)
        sample_indices = words.concat_ranges(np.zeros_like(sample_sizes), sample_sizes)
        positions = (
            sample_indices
            * np.repeat(lengths, sample_sizes)
            // np.repeat(sample_sizes, sample_sizes)
        )
        codes = tokens.codes[np.repeat(tokens.bounds[:-1], sample_sizes) + positions]
        return words.as_lists(
            words.lengths_to_offsets(sample_sizes), tokens.vocabulary.take(codes)
        )

    cutoffs_df = _sample_cutoffs(
        valid_df, texts_per_language, sample_texts, sample_languages
    )
    sample = (
        valid_df.join(F.broadcast(cutoffs_df), "lang")
        .filter(F.col("grade") <= F.col("cutoff"))
        .dropDuplicates(["lang", "draw"])
        .select(
            "lang",
            "draw",
            words.text_udf(sample_words, "array<string>")("text").alias("words"),
        )
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )
    if not len(sample):
        return Crf.untrained([], pa.array([], pa.string()), np.zeros((0, 0), bool))
    return _train(sample["lang"].combine_chunks(), sample["words"].combine_chunks())


def identify_languages(docs_df: DataFrame, model: Crf) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments`` columns, based only on each row's full text.

    ``lang_pred`` is the language with the largest expected fraction of the words that contain
    letters, and ``score`` is that fraction. Ties go to the first language in code-point order.
    ``segments`` lists runs of words with the same most likely language as zero-based,
    end-exclusive word ranges.

    Null texts and texts without letters get ``und``, a score of 0 and no segments, as do all texts
    if the model has no labels. Duplicate rows and null IDs are preserved, existing columns with
    these three names are overwritten, and empty input gives empty output.
    """
    prediction = _language_id_column(docs_df.sparkSession, model)
    return docs_df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "segments")}
    )


def filter_by_language(
    docs_df: DataFrame,
    model: Crf,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all of the model's labels. Texts without letters are always dropped.
    If the model has no labels, all other rows are kept. The schema is unchanged.
    """
    if not model.labels:
        return docs_df.filter(F.col("text").rlike(_LETTER))
    prediction = _language_id_column(docs_df.sparkSession, model)
    is_allowed = prediction["lang_pred"].isin(
        list(model.labels if languages is None else languages)
    )
    return docs_df.filter(is_allowed & (prediction["score"] >= min_score))


def _tokenize_letters(texts: pa.Array) -> Words:
    return words.split_words(texts).folded(_LETTER)


def _sample_cutoffs(
    df: DataFrame, texts_per_language: int, max_texts: int, max_languages: int
) -> DataFrame:
    """Return the highest hash bucket (``grade``) within quota for each of the top languages.

    A language's first bucket is always included, even if it exceeds the quota.
    """
    histogram_df = materialize_table(
        df.groupBy("lang", "grade").agg(F.count_distinct("draw").alias("texts"))
    )
    language_counts_df = histogram_df.groupBy("lang").agg(F.sum("texts").alias("size"))
    top_languages_df = language_counts_df.orderBy(F.desc("size"), "lang").limit(
        max_languages
    )
    quota = min(texts_per_language, max_texts // max(top_languages_df.count(), 1))
    running_total = F.sum("texts").over(Window.partitionBy("lang").orderBy("grade"))
    return (
        histogram_df.join(F.broadcast(top_languages_df), "lang")
        .withColumn("so_far", running_total)
        .filter((F.col("so_far") <= quota) | (F.col("so_far") == F.col("texts")))
        .groupBy("lang")
        .agg(F.max("grade").alias("cutoff"))
    )


def _train(langs: pa.Array, word_lists: pa.Array) -> Crf:
    """Maximize the conditional likelihood of synthetic code-switched texts with AdaGrad."""
    langs = langs.dictionary_encode()
    encoded_words = word_lists.flatten().dictionary_encode()
    labels = langs.dictionary.to_pylist()
    vocabulary = encoded_words.dictionary
    codes = encoded_words.indices.to_numpy()
    word_labels = langs.indices.to_numpy()[
        pc.list_parent_indices(word_lists).to_numpy()
    ]
    label_offsets = np.searchsorted(word_labels, np.arange(len(labels) + 1))

    in_lexicon = np.zeros((len(vocabulary), len(labels)), bool)
    for label in range(len(labels)):
        counts = np.bincount(codes[label_offsets[label] : label_offsets[label + 1]])
        top_codes = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
        in_lexicon[top_codes[counts[top_codes] > 1], label] = True
    lexicon_codes = np.flatnonzero(in_lexicon.any(1))
    model = Crf.untrained(
        labels, vocabulary.take(lexicon_codes), in_lexicon[lexicon_codes]
    )

    weight_groups = [model.feature_weights, model.lexicon_weights, model.transitions]
    squared_grad_sums = [np.full_like(weights, 0.1) for weights in weight_groups]
    rng = np.random.default_rng(0)
    words_per_step = _TEXTS_PER_STEP * _SPANS_PER_TEXT * (_MAX_SPAN_WORDS + 1) // 2
    for _ in range(max(len(codes) // words_per_step, _MIN_STEPS)):
        span_labels = rng.choice(
            np.flatnonzero(np.diff(label_offsets)), _TEXTS_PER_STEP * _SPANS_PER_TEXT
        )
        lengths = rng.integers(1, _MAX_SPAN_WORDS, len(span_labels), endpoint=True)
        lengths = np.minimum(lengths, np.diff(label_offsets)[span_labels])
        starts = rng.integers(
            label_offsets[span_labels],
            label_offsets[span_labels + 1] - lengths,
            endpoint=True,
        )
        positions = words.concat_ranges(starts, lengths)
        unique_codes, batch_codes = np.unique(codes[positions], return_inverse=True)
        batch = Words(
            vocabulary.take(unique_codes),
            batch_codes,
            words.lengths_to_offsets(lengths)[::_SPANS_PER_TEXT],
        )
        gradients = model.gradients(batch, word_labels[positions])
        for weights, squared_grad_sum, (rows, gradient) in zip(
            weight_groups, squared_grad_sums, gradients, strict=True
        ):
            squared_grad_sum[rows] += gradient**2
            weights[rows] += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[rows])
    return model


def _language_id_column(spark: SparkSession, model: Crf) -> Column:
    if not model.labels:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(_RESULT_SCHEMA)
    get_model = broadcast_model(spark, model)
    label_names = pa.array([*model.labels, UNDETERMINED])

    def predict_languages(texts: pa.Array) -> pa.Array:
        tokens = _tokenize_letters(texts)
        has_letters = tokens.non_empty()
        text_indices = np.repeat(np.arange(len(texts)), np.diff(tokens.bounds))
        word_counts = np.bincount(text_indices[has_letters], minlength=len(texts))
        if has_letters.any():
            marginals = get_model().marginals(tokens)
        else:
            marginals = np.zeros((len(text_indices), 1))
        expected_counts = np.stack(
            [
                np.bincount(text_indices, probs * has_letters, len(texts))
                for probs in marginals.T
            ]
        )
        # Round off floating-point noise, which depends on the text's position in its batch.
        scores = np.round(expected_counts / np.maximum(word_counts, 1), 9)

        word_labels = marginals.argmax(1)
        starts = np.flatnonzero(
            np.diff(word_labels, prepend=-1) | np.diff(text_indices, prepend=-1)
        )
        ends = np.append(starts, len(word_labels))[1:]
        starts, ends = (
            offsets[word_counts[text_indices[starts]] > 0] for offsets in (starts, ends)
        )
        text_starts = tokens.bounds[text_indices[starts]]
        segments = words.as_structs(
            lang=label_names.take(word_labels[starts]),
            start=starts - text_starts,
            end=ends - text_starts,
        )
        return words.as_structs(
            lang_pred=label_names.take(
                np.where(word_counts > 0, scores.argmax(0), len(label_names) - 1)
            ),
            score=scores.max(0),
            segments=words.as_lists(np.searchsorted(starts, tokens.bounds), segments),
        )

    # CRF message passing uses memory proportional to the number of words times languages.
    chunk_bytes = 3 * words.CHUNK_BYTES // max(len(model.labels), 4)
    return words.text_udf(predict_languages, _RESULT_SCHEMA, chunk_bytes)("text")
