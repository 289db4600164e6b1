"""Synthetic data and helpers for the corpus tests."""

import hashlib
import random
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "É é\u00a0x",
    "漢字 😀\x0bz",
    "12 ... 34",
    "a\0b",
]
# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "node",
    "size",
    "count",
    "key",
    "digest",
    "identity",
    "content",
    "a.b",
]
CONFLICTING_COLUMNS += [
    "lang_pred",
    "lot",
    "queue",
    "redacted",
    "start",
    "rank",
    "draw",
    "cell",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def generate_words(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def make_arrow_table(schema, rows):
    """Build an Arrow table with ``CONFLICTING_COLUMNS`` appended. Rows may omit trailing fields."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return table


def make_documents_df(spark, rows, num_partitions=3):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    return spark.createDataFrame(make_arrow_table(DOCUMENTS_SCHEMA, rows)).repartition(
        num_partitions
    )


def write_dataset(data_dir, table_name, schema, rows):
    pq.write_table(make_arrow_table(schema, rows), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def make_edge_case_embeddings():
    """Return coarse, tie-prone vectors (a third are duplicates) and every kind of invalid vector."""
    rng = np.random.default_rng(3)
    vectors = (rng.integers(-2, 2, (200, 64)) / 256).tolist()
    vectors += [vectors[7]] * 100 + [[0.0] * 64, [-1e-9] * 64, [1e6, *[3000.5] * 63]]
    vectors += [None, [], [1.0] * 63, [1.0] * 32]
    vectors += [
        [invalid_value, *vectors[0][1:]]
        for invalid_value in (None, np.nan, np.inf, -np.inf)
    ]
    ids = (rng.permutation(len(vectors)) - 20).tolist()
    return [
        (vec_id, vector, vec_id % 4 or None) for vec_id, vector in zip(ids, vectors)
    ]


def quantize_embeddings(rows):
    """Return the rows with finite 64-dimensional embeddings and their quantized integer vectors."""
    valid_rows = [row for row in rows if len(row["embedding"] or ()) == 64]
    valid_rows = [
        row
        for row in valid_rows
        if np.isfinite(np.array(row["embedding"], float)).all()
    ]
    return valid_rows, np.floor(
        256 * np.array([row["embedding"] for row in valid_rows])
    ).astype(np.int64)


def reference_kmeans(points, centroids, iterations):
    """Run brute-force k-means and return the centroids, assignments and squared distances."""
    centroids = centroids.copy()
    for remaining in range(iterations, -1, -1):
        distances = ((points[:, None] - centroids) ** 2).sum(2)
        assignments = distances.argmin(1)
        for cluster in set(assignments) if remaining else ():
            centroids[cluster] = (
                points[assignments == cluster].sum(0) // (assignments == cluster).sum()
            )
    return centroids, assignments, distances.min(1)


def hash_integers(numbers):
    return hashlib.sha256(
        ",".join(str(int(n)) for n in np.ravel(numbers)).encode()
    ).hexdigest()


def read_parquet_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def has_extra_columns(row):
    return all(row[name] == name for name in CONFLICTING_COLUMNS)
