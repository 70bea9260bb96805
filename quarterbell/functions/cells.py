"""Parsers for workbook cells, which are ``struct<kind, text, num, ts>`` or null when blank."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbell.functions.dates import iso_date
from quarterbell.functions.numbers import finite_or_null
from quarterbell.functions.text import ColumnOrName, clean_text


def cell_at(index: int) -> Column:
    """Return the element of ``cells`` at ``index``, or null if out of bounds."""
    return F.get("cells", index)


def cell_date(cell: Column) -> Column:
    """Return the date of a date cell. Dates stored as text or plain numbers return null."""
    return F.when(cell["kind"] == "date", cell["ts"].cast("date"))


def cell_text(cell: Column) -> Column:
    """Return the cell's trimmed text, or ``''`` if blank."""
    return clean_text(cell["text"])


def cell_code(cell: Column) -> Column:
    """Return the issuer code, padding numeric cells to four digits to restore leading zeros.

    The cell type is never inferred from its text: ``130E0`` is a code, not a number.
    """
    number = cell["num"]
    is_numeric = (cell["kind"] == "number") & finite_or_null(number).isNotNull()
    padded = F.format_string("%04.0f", number - number % 1)
    return F.when(is_numeric, padded).otherwise(cell_text(cell))


def cell_year_end(cell: Column) -> Column:
    """Return the fiscal year end: an ISO date for date cells, otherwise the raw text."""
    return F.coalesce(iso_date(cell_date(cell)), cell["text"], F.lit(""))


def fiscal_year_of(year_end: ColumnOrName) -> Column:
    """Return the text before the first hyphen in ``year_end``, or the whole value if it has none."""
    return F.substring_index(year_end, "-", 1)
