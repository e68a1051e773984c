"""Builders for small test corpora. All texts are synthetic."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int64(), "toxic": pa.int64()}
    ),
}

# Edge cases for tokenization, case folding and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\0",
    "x",
    "a b",
    " a  b \t c\r\n",
    "12 34",
    "!?",
    "\x0b\x0c\x1c \x85\xa0 ",
]
EDGE_CASE_TEXTS += [
    "ÀB àb Ab aB",
    "İß ﬁ K",
    "漢字 かな",
    "\U0001f600 \U00010400\U00010428",
    "é ▁ <s> </s>▁▁x ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row document text_hash words lines domain kept fingerprint rank label candidates secrets holder owner digest
    block epoch weight n_tokens pretoken checksum seed place lot guess score notices content payload _key _salt
""".split() + ["with.dot"]


def prose(seed, num_words=80, alphabet="abcdefghilmnoprstu"):
    """Generate lines of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def make_documents(texts, **overrides):
    """Build one document per text, with sequential ids starting at 0."""
    return [
        {"doc_id": doc_id, "text": text, "source": "site", **overrides}
        for doc_id, text in enumerate(texts)
    ]


def create_df(spark, rows, table_name="documents"):
    """Create a DataFrame of at most two partitions from dicts, using the named table's schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, SCHEMAS[table_name])
    ).coalesce(2)


def with_conflicting_columns(table):
    """Append a string column to an Arrow table for each name in ``CONFLICTING_COLUMN_NAMES``."""
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table


def write_tables(output_dir, **tables):
    """Write every table to ``output_dir`` with conflicting columns added. Omitted tables are written empty."""
    os.makedirs(output_dir, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = with_conflicting_columns(
            pa.Table.from_pylist(tables.get(name, []), schema)
        )
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def read_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
