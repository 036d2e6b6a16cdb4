"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "rate",
    "draw",
    "places",
    "place",
    "deleted",
    "content",
    "record",
    "block",
    "a.b c",
)


def random_text(seed, num_words, alphabet="abcdefghijklmnop"):
    """Generate a line of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_texts_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df):
    """Add a constant string column for each name in :data:`CONFLICTING_COLUMNS`."""
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def edge_case_texts():
    """Return rows covering null, blank and very long texts, duplicate rows, an ID with two texts, and null IDs."""
    long_text = "\n".join(random_text(seed, 60) for seed in range(1000, 1500))
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\r\n"),
        (904, "12 345 !?"),
        (905, long_text),
        (906, long_text + "\nand one more line"),
        (907, random_text(907, 30)),
        (907, random_text(907, 30)),
        (908, random_text(908, 30)),
        (908, random_text(909, 30)),
        (None, random_text(907, 30)),
        (None, random_text(910, 30)),
        (None, None),
        (-5, "Ünï\u00a0cödé \x00 𝔘 İ e\u0301 \x1c ß ΣΑΣ 漢字" + "語" * 700),
        (2**63 - 1, "x" * 5000),
    ]


def to_multiset(rows):
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows))


def write_corpus(folder, **rows_by_table):
    """Write each table's row tuples to Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir, table):
    """Read a Parquet table from ``data_dir`` as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
