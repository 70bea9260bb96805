"""Skew-resistant consecutive row numbering within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_N_SALT_BUCKETS = 256


def with_group_rank(
    df: DataFrame, group_col: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each non-null ``group_col`` value from 0, in an order set by ``id_cols``.

    A plain window would send a hot key to a single task. Instead, groups are salted with a hash of
    ``id_cols``, and each salt bucket is numbered separately, then offset by the preceding bucket sizes.
    """
    df = df.drop(output_col)
    salt = F.pmod(F.xxhash64(*id_cols), F.lit(_N_SALT_BUCKETS))
    salted = df.select(
        F.col(group_col).alias("group"), salt.alias("salt"), F.struct("*").alias("row")
    )
    running_total = F.sum("count").over(Window.partitionBy("group").orderBy("salt"))
    offsets = (
        salted.groupBy("group", "salt")
        .count()
        .withColumn("shift", running_total - F.col("count"))
    )
    bucket_window = Window.partitionBy("group", "salt").orderBy(
        *(F.col("row")[name] for name in id_cols)
    )
    numbered = salted.withColumn("place", F.row_number().over(bucket_window) - 1)
    rank = (F.col("shift") + F.col("place")).alias(output_col)
    return numbered.join(offsets, ["group", "salt"]).select("row.*", rank)
