"""Deduplication and top-N selection per key, using an explicit sort order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbell.functions.text import ColumnOrName


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the window group limit in each task before the shuffle, so a hot key shuffles at
    most ``n`` rows per task.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)


def keep_first(
    rows: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key. Unlike ``dropDuplicates``, ``order`` determines which is kept."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def keep_latest_fetch(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    tiebreakers: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Keep the most recently fetched row per key, breaking ties by ``tiebreakers`` descending."""
    return keep_first(
        rows, keys, [F.desc(column) for column in ("fetched_at", *tiebreakers)]
    )
