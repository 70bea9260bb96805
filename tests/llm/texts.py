"""Test corpora and helpers. All texts, including the junk and the insults, are synthetic."""

import random
import re
import zlib
from itertools import product

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ka to mi ra ne su lo vi da pe".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "a b c",
    "a a a a",
    "  leading and trailing  ",
    "line\n\nline\n \n \nline\r\nline",
    "ÉÀ İß ΣΑΣ nbsp wide　gap\x1cfile\x85next é ́mark",
    "日本語のテキスト 🙂👩‍👩‍👧 \x00nul � ▁mark▁▁s",
    "<s> </s> <unk> <0x41> <|endoftext|> x<|startoftext|>y don't 12345 #*$%&|<>",
    "x" * 70_000,
    " " * 300 + "gap" + " " * 37,
    "word " * 30_000,
]


def prose(seed, n_words=120):
    """Generate sentences whose word frequencies follow Zipf's law."""
    frequencies = [1 / rank for rank in range(8, len(VOCABULARY) + 8)]
    words = random.Random(seed).choices(VOCABULARY, frequencies, k=n_words)
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def documents(spark, texts, ids=None, **extra_columns):
    """Create a documents DataFrame with three partitions. IDs are sequential from 0 by default."""
    return spark.createDataFrame(
        make_document_table(texts, ids, **extra_columns)
    ).repartition(3)


def make_document_table(texts, ids=None, /, **extra_columns):
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )


def make_labels_df(spark, labels):
    """Create a labels DataFrame with sequential document IDs starting at 0."""
    ids = pa.array(range(len(labels)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "label": pa.array(labels, pa.int32())})
    )


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: row[key])


def table_rows(data_dir, name):
    return sorted(
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist(), key=_first_value
    )


def run_document_sql(table, sql):
    """Run a DuckDB query against an Arrow table of documents and return the rows."""
    with duckdb.connect() as conn:
        id_strings = [str(doc_id) for doc_id in table["doc_id"].to_pylist()]
        checksums = pa.table(
            {"id": id_strings, "checksum": [zlib.crc32(s.encode()) for s in id_strings]}
        )
        conn.register("documents", table)
        conn.register("checksums", checksums)
        conn.execute(
            "create macro crc32(x) as (select checksum from checksums where id = x)"
        )
        return conn.sql(sql).fetchall()


def compute_holdout_error_rates(scores, data_dir, label_col):
    """Return the false positive and false negative rates on the holdout set."""
    true_labels = {
        row["doc_id"]: row[label_col] for row in table_rows(data_dir, "labels")
    }
    pairs = [
        (true_labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    ]
    errors_by_class = [
        [predicted != label for true_label, predicted in pairs if true_label == label]
        for label in (0, 1)
    ]
    return [sum(errors) / len(errors) for errors in errors_by_class]


def _first_value(row):
    return next(iter(row.values()))
