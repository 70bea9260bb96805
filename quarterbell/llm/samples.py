"""Holdout folds and size-bounded training samples for classifiers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbell.llm.batches import select_id_and_text
from quarterbell.runtime import checkpoint_without_stats

_OVERSAMPLE_MARGIN = 100


class SampleSize(NamedTuple):
    """Maximum number of texts and total bytes of text in a training sample."""

    texts: int = 20_000
    bytes: int = 48 << 20


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``; false for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def draw_labelled_sample(
    docs: DataFrame, labels: DataFrame | None, limits: SampleSize
) -> DataFrame:
    """Sample untruncated texts that have ``labels`` (doc_id, label), returning (key, text, label).

    Texts are deduplicated and their labels averaged; null labels are ignored. Texts are selected
    in order of their hash, ``key``, so the sample does not depend on partitioning.
    Selection shuffles only ids and sizes. If ``labels`` is None, every text is labelled 1.
    """
    texts = select_id_and_text(docs).withColumn("key", F.xxhash64("text"))
    sizes = texts.select("doc_id", "key", F.octet_length("text").alias("bytes"))
    if labels is None:
        sizes = sizes.withColumn("label", F.lit(1.0))
    else:
        valid_labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
        sizes = sizes.join(valid_labels, "doc_id")
    deduped = sizes.groupBy("key", "bytes").agg(
        F.min("doc_id").alias("doc_id"), F.avg("label").alias("label")
    )
    deduped = checkpoint_without_stats(deduped.filter(F.col("bytes") <= limits.bytes))
    # Hashes are uniform, so the smallest fall well within this fraction. Only those go to a single task.
    fraction = min((2 * limits.texts + _OVERSAMPLE_MARGIN) / max(deduped.count(), 1), 1)
    candidates = (
        deduped.filter(F.col("key") <= (fraction - 0.5) * 2**64)
        .orderBy("key")
        .limit(limits.texts)
    )
    within_limit = F.sum("bytes").over(Window.orderBy("key")) <= limits.bytes
    selected = (
        candidates.withColumn("fits", within_limit)
        .filter("fits")
        .select("doc_id", "key", "label")
    )
    sample = texts.join(F.broadcast(selected), ["doc_id", "key"]).select(
        "key", "text", "label"
    )
    return checkpoint_without_stats(sample.distinct())
