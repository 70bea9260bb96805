"""Text cleaning and comparison."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that text is neither null nor ``''``. Never returns null, so it is safe to negate."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def empty_if_null(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def clean_text(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace; null becomes ``''``.

    The built-in ``trim`` does not remove tabs, line breaks or the ideographic space.
    """
    return empty_if_null(F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", ""))


def name_key(name: ColumnOrName) -> Column:
    """Normalize a company name for matching: apply NFKC, remove whitespace and preserve case."""
    return F.regexp_replace(
        F.arrow_udf(_normalize_nfkc, "string")(name), r"(?U)\s+", ""
    )


def _normalize_nfkc(texts: pa.Array) -> pa.Array:
    normalized = [
        text and unicodedata.normalize("NFKC", text) for text in texts.to_pylist()
    ]
    return pa.array(normalized, pa.string())


def full_code(code: ColumnOrName) -> Column:
    """Normalize an issuer code to five characters. Workbooks often omit the trailing ``0``."""
    code = as_column(code)
    return F.when(F.length(code) == 4, F.concat(code, F.lit("0"))).otherwise(code)
