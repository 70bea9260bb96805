"""Skew-resistant joins and aggregations for data in which a few keys hold most of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbell.functions.text import ColumnOrName
from quarterbell.runtime import checkpoint, get_shuffle_partitions

ROWS_PER_SALT = 5_000
BROADCAST_ROWS = 200_000

_MAX_HOT_KEYS = 1_000
_NUM_GROUP_SALTS = 256


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner or left equi-join, salting the hot keys of ``left`` with a hash of ``salt_by``.

    Adaptive query execution detects skew from join input size only. It would not split a key with
    many small rows and a high fan-out, and would even coalesce such keys into one task. This join
    salts the 1,000 largest keys in proportion to their row counts, replicates only the matching
    rows of ``right``, and uses a fixed partition count. Any other key holds under 0.1% of the rows
    and is not salted.
    """
    keys = list(keys)
    large_keys = left.groupBy(*keys).count().filter(F.col("count") > rows_per_salt)
    hot_keys = large_keys.orderBy(F.desc("count"), *keys).limit(_MAX_HOT_KEYS)
    hot_keys = F.broadcast(
        hot_keys.select(*keys, F.ceil(F.col("count") / rows_per_salt).alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    left = left.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    right = right.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    left = left.drop("_salts").repartition(
        get_shuffle_partitions(left.sparkSession), *keys, "_salt"
    )
    return (
        left.hint("merge")
        .join(right.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_lookups(
    lookups_df: DataFrame, facts_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner-join a narrow ``lookups_df`` to ``facts_df``, broadcasting if small, else salting.

    The lookup rows are counted explicitly because Spark's size estimate ignores exploded rows.
    """
    lookups_df = checkpoint(lookups_df)
    if lookups_df.count() <= BROADCAST_ROWS:
        return F.broadcast(lookups_df).join(facts_df, list(keys))
    return salted_join(lookups_df, facts_df, keys, salt_by)


def with_group_min(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``value_col`` per ``key``, salting to spread each key across tasks."""
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(value_col), F.lit(_NUM_GROUP_SALTS))
    )
    partial_min_df = salted_df.groupBy(key, "_salt").agg(
        F.min(value_col).alias(output_col)
    )
    group_min_df = partial_min_df.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key))
    )
    return salted_df.join(group_min_df, [key, "_salt"]).drop("_salt")


def broadcast_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is at most ``BROADCAST_ROWS``."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Like ``broadcast_by_row_count`` for an unknown row count. Small inputs are computed once."""
    head = df.limit(BROADCAST_ROWS + 1).toArrow()
    if len(head) > BROADCAST_ROWS:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))
