"""Extract the main text of web pages by classifying their HTML blocks with a recurrent labeller."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm import block_labeller, words
from stockcast.llm.block_labeller import BlockLabeller
from stockcast.llm.html_leaves import Leaves, parse_leaves

_SAMPLE_HASH_RANGE = 1 << 62
_EXAMPLE_SCHEMA = "array<struct<text: string, path: long, opens: boolean, label: long>>"
_BLOCKS_SCHEMA = "array<struct<text: string, score: double>>"


def fit_block_labeller(
    pages: DataFrame,
    sample_pages: int = 400,
    leaves_per_page: int = 120,
    chars_per_leaf: int = 500,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller on ``pages`` (``page_id, html``), deriving the labels from their markup.

    The training sample is limited to ``sample_pages`` pages, selected by hash. Long pages keep the
    ``leaves_per_page`` leaves nearest their start and end, and each leaf is truncated to
    ``chars_per_leaf`` characters.

    Null pages are skipped and duplicate rows count once. Empty input still returns a labeller,
    trained only on synthetic layouts. The result does not depend on row order or partitioning.
    """

    def label_by_markup(html: pa.Array) -> pa.Array:
        leaves = parse_leaves(html.to_pylist())
        sizes = np.diff(leaves.bounds)
        indices = np.arange(len(leaves.texts))
        positions = indices - leaves.bounds[:-1].repeat(sizes)
        selected = indices[
            np.minimum(positions, sizes.repeat(sizes) - 1 - positions)
            < leaves_per_page // 2
        ]
        truncated_texts = [
            leaves.texts[index].strip()[:chars_per_leaf] for index in selected
        ]
        examples = words.as_structs(
            text=pa.array(truncated_texts, pa.string()),
            path=leaves.paths[selected],
            opens=leaves.opens[selected],
            label=block_labeller.markup_labels(leaves)[selected],
        )
        return words.as_lists(np.searchsorted(selected, leaves.bounds), examples)

    page_hash = F.pmod(
        F.xxhash64(F.lit(seed), "page_id", "html"), F.lit(_SAMPLE_HASH_RANGE)
    ).alias("draw")
    hashed_pages = pages.filter(F.isnotnull("html")).select(page_hash, "html")
    distinct_count = hashed_pages.agg(F.approx_count_distinct("draw")).first()[0]
    # Oversample so that about twice the required pages pass the filter, regardless of the task count.
    cutoff = min(
        2 * sample_pages * _SAMPLE_HASH_RANGE // max(distinct_count, 1),
        _SAMPLE_HASH_RANGE,
    )
    sample = (
        hashed_pages.filter(F.col("draw") < cutoff)
        .dropDuplicates(["draw"])
        .select(
            "draw",
            words.text_udf(label_by_markup, _EXAMPLE_SCHEMA)("html").alias("leaves"),
        )
        .orderBy("draw")
        .limit(sample_pages)
        .toArrow()["leaves"]
        .combine_chunks()
    )
    texts, *columns = sample.flatten().flatten()
    paths, is_block_start, labels = (
        column.to_numpy(zero_copy_only=False) for column in columns
    )
    offsets = words.lengths_to_offsets(sample.value_lengths().to_numpy())
    return block_labeller.train(
        Leaves(texts.to_pylist(), paths, is_block_start, offsets), labels, seed
    )


def extract_main_text(
    pages: DataFrame, model: BlockLabeller, min_score: float = 0.5
) -> DataFrame:
    """Add a ``blocks`` column of ``text, score`` structs and a ``text`` column with the main text.

    The full ``html`` is parsed without a shuffle, and each block is scored in the context of its
    whole page. Block-level tags and ``<br>`` end a block. Within a block, character references are
    decoded and runs of Unicode whitespace collapse to one space. The main text consists of the
    blocks scoring at least ``min_score``, in page order, one per line. Scripts, styles, HTML
    comments and hidden elements are excluded.

    A null or empty page yields no blocks and an empty text. Duplicate rows and null ids are
    preserved, existing ``blocks`` and ``text`` columns are overwritten, and empty input returns an
    empty result.
    """

    def score_blocks(html: pa.Array) -> pa.Array:
        leaves = parse_leaves(html.to_pylist())
        starts = np.flatnonzero(leaves.opens)
        block_spans = pairwise([*starts.tolist(), len(leaves.texts)])
        texts = [
            " ".join("".join(leaves.texts[start:end]).split())
            for start, end in block_spans
        ]
        # Round the scores because their least significant digits depend on batch composition.
        scores = model.scores(leaves)[starts].round(3)
        blocks = words.as_structs(text=pa.array(texts, pa.string()), score=scores)
        return words.as_lists(np.searchsorted(starts, leaves.bounds), blocks)

    content_blocks = F.filter("blocks", lambda block: block["score"] >= min_score)
    scored = pages.withColumn(
        "blocks", words.text_udf(score_blocks, _BLOCKS_SCHEMA)("html")
    )
    return scored.withColumn("text", F.array_join(content_blocks["text"], "\n"))
