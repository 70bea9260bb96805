"""Convert rejected inputs to a common schema so that a job can write them to one table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbell.functions.text import ColumnOrName, as_column

# The ID column and raw payload column of each input table.
_DOWNLOAD_COLUMNS = {
    "api_responses": ("response_id", "body"),
    "schedule_pages": ("page_id", "html"),
    "workbook_files": ("file_id", "content"),
}


def build_download_rejects(downloads: DataFrame, input_table: str) -> DataFrame:
    """Build reject rows, including the raw payload, for downloads with a non-null ``reason``."""
    id_col, payload_col = _DOWNLOAD_COLUMNS[input_table]
    return _rejects(
        downloads, input_table, id_col, "reason", payload_col, status="status"
    )


def build_row_rejects(
    df: DataFrame, input_table: str, reason: Column, payload: ColumnOrName
) -> DataFrame:
    """Build reject rows for records or sheet rows of valid downloads with a non-null ``reason``."""
    id_col, _ = _DOWNLOAD_COLUMNS[input_table]
    return _rejects(df, input_table, id_col, reason, payload, row_pos="row_pos")


def union_rejects(*rejects: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, rejects)


def _rejects(
    df: DataFrame,
    input_table: str,
    id_col: str,
    reason: ColumnOrName,
    payload: ColumnOrName,
    status: str = "null",
    row_pos: str = "null",
) -> DataFrame:
    return df.filter(as_column(reason).isNotNull()).select(
        F.lit(input_table).alias("input_table"),
        F.col(id_col).alias("input_id"),
        F.expr(row_pos).cast("bigint").alias("row_pos"),
        F.expr(status).cast("int").alias("status"),
        as_column(reason).alias("reason"),
        as_column(payload).cast("binary").alias("payload"),
    )
