"""Decode downloaded XLSX workbooks into typed sheet rows in parallel."""

from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbell.conventions import HEADER_ROW
from quarterbell.sources.inputs import download_failure_reason
from quarterbell.sources.xlsx import FirstSheet

_SheetReader = Callable[[FirstSheet], list]

_DOWNLOAD_COLUMNS = ["file_id", "url", "status", "fetched_at"]
_RAW_ROW_SCHEMA = (
    "reason string, row_pos bigint, cells array<struct<kind: string, text: string>>"
)
_RAW_ROW_ARROW_TYPE = pa.struct(
    [
        ("download", pa.int32()),
        ("reason", pa.string()),
        ("row_pos", pa.int64()),
        ("cells", pa.list_(pa.struct([("kind", pa.string()), ("text", pa.string())]))),
        ("content", pa.binary()),
    ]
)
_ROWS_PER_BATCH = 2_000

# Days from each Excel date system's epoch to 1970-01-01, and the Unix time range of years 1-9999.
_UNIX_EPOCH_OFFSET_DAYS = {"date1900": 25_569, "date1904": 24_107}
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def decode_workbooks(files: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Decode the rows below ``header_row`` in the first sheet of each download.

    Returns one row per sheet row, with its ``row_pos`` and typed ``cells``. No download is dropped:
    an empty or invalid workbook produces a single row with a null ``row_pos``. An invalid one also
    has a failure ``reason`` and keeps its ``content``.
    """
    raw_rows = _extract_raw_rows(files, lambda sheet: list(sheet.rows(header_row + 1)))
    return raw_rows.withColumn("cells", F.transform("cells", _to_typed_cell))


def decode_headers(files: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Like ``decode_workbooks``, for the header row only. Other rows are dropped in the worker."""

    def read_header(sheet: FirstSheet) -> list:
        return [
            (row_number, cells)
            for row_number, cells in sheet.rows(header_row)
            if row_number == header_row
        ]

    return _extract_raw_rows(files, read_header).withColumn(
        "cells", F.transform("cells", _to_typed_cell)
    )


def find_invalid_workbooks(files: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Return the downloads that ``decode_workbooks`` rejects. Cells are dropped in the worker."""

    def consume_rows(sheet: FirstSheet) -> list:
        return list(deque(sheet.rows(header_row + 1), maxlen=0))

    return _extract_raw_rows(files, consume_rows).filter("reason is not null")


def select_sheet_rows(decoded: DataFrame) -> DataFrame:
    """Select the data rows of decoded workbooks, with the ``workbook_rows`` archive's columns."""
    return decoded.filter(F.col("row_pos").isNotNull()).select(
        "file_id", F.col("url").alias("source_file"), "row_pos", "cells", "fetched_at"
    )


def explode_sheet_cells(decoded: DataFrame) -> DataFrame:
    """Return one row per non-blank cell, with its value in the column matching its type."""
    cell = F.col("cell")
    cells = decoded.select(
        "file_id", "row_pos", F.posexplode_outer("cells").alias("col_pos", "cell")
    )
    return cells.filter(cell.isNotNull()).select(
        "file_id",
        "row_pos",
        "col_pos",
        cell["kind"].alias("kind"),
        F.when(cell["kind"].isin("text", "bool"), cell["text"]).alias("text_value"),
        cell["num"].alias("number_value"),
        cell["ts"].alias("time_value"),
    )


def _to_typed_cell(stored: Column) -> Column:
    kind, text = stored["kind"], stored["text"]

    def build_cell(
        kind: Column, text: Column, num: Column | None = None, ts: Column | None = None
    ):
        return F.struct(
            kind.alias("kind"),
            text.alias("text"),
            F.lit(num).cast("double").alias("num"),
            F.lit(ts).cast("timestamp_ntz").alias("ts"),
        )

    is_serial_date = kind.isin(*_UNIX_EPOCH_OFFSET_DAYS)
    timestamp = F.when(
        is_serial_date, _serial_to_timestamp(kind, text.try_cast("double"))
    ).when(kind == "iso_date", text.try_cast("timestamp_ntz"))
    return (
        F.when(kind.isin("text", "bool"), build_cell(kind, text))
        .when(
            timestamp.isNotNull(),
            build_cell(F.lit("date"), timestamp.cast("string"), ts=timestamp),
        )
        .when(
            is_serial_date | (kind == "number"),
            build_cell(F.lit("number"), text, text.try_cast("double")),
        )
        .when(stored.isNotNull(), build_cell(F.lit("text"), text))
    )


def _serial_to_timestamp(date_system: Column, serial: Column) -> Column:
    """Convert an Excel serial date to a timestamp in whole seconds; null outside years 1-9999."""
    # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
    days_1900 = (
        serial
        + ((serial > 0) & (serial < 60)).cast("int")
        - _UNIX_EPOCH_OFFSET_DAYS["date1900"]
    )
    days = F.when(date_system == "date1900", days_1900).otherwise(
        serial - _UNIX_EPOCH_OFFSET_DAYS["date1904"]
    )
    seconds = F.floor(days * 86_400 + 0.5)
    timestamp = F.timestamp_add("SECOND", seconds, F.expr("timestamp_ntz '1970-01-01'"))
    return F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), timestamp)


def _extract_raw_rows(files: DataFrame, read: _SheetReader) -> DataFrame:
    downloads = files.select(
        *_DOWNLOAD_COLUMNS,
        download_failure_reason("content").alias("reason"),
        "content",
    )
    schema = f"{files.select(*_DOWNLOAD_COLUMNS).schema.toDDL()}, {_RAW_ROW_SCHEMA}, content binary"
    return downloads.mapInArrow(partial(_extract_arrow_batches, read=read), schema)


def _extract_arrow_batches(
    batches: Iterator[pa.RecordBatch], read: _SheetReader
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batched(_iter_workbook_rows(batch, read), _ROWS_PER_BATCH):
            raw_rows = pa.RecordBatch.from_struct_array(
                pa.array(rows, _RAW_ROW_ARROW_TYPE)
            )
            downloads = batch.select(_DOWNLOAD_COLUMNS).take(raw_rows["download"])
            yield pa.RecordBatch.from_arrays(
                downloads.columns + raw_rows.columns[1:],
                _DOWNLOAD_COLUMNS + raw_rows.schema.names[1:],
            )


def _iter_workbook_rows(batch: pa.RecordBatch, read: _SheetReader) -> Iterator[tuple]:
    for download_index, reason in enumerate(batch["reason"].to_pylist()):
        content = batch["content"][download_index].as_py()
        rows = []
        if reason is None:
            # Read the whole sheet first, so a file corrupted near the end emits no partial rows.
            # Corruption can raise almost any exception, and must fail only the affected file.
            try:
                rows = read(FirstSheet(content))
            except MemoryError:
                raise
            except Exception:
                reason = "malformed"
        for row_pos, cells in rows or [(None, None)]:
            yield download_index, reason, row_pos, cells, content if reason else None
