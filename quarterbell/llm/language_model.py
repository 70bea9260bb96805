"""Score texts with a hashed maximum-entropy language model trained on the full corpus.

A text is tokenized into its words (ASCII-lowercased) plus an end token. Each token maps to a slot:
frequent words get a dedicated slot, and the rest share one with words of the same suffix. A shared
slot is the root of a tree with one leaf per training word, however many there are, plus one for
unknown words. ``maxent`` predicts each leaf from the preceding leaves, so every training word stays
distinct, both as a target and as context. The probabilities of all leaves sum to 1.

The vocabulary stays distributed as a DataFrame. The leaves of frequent words are broadcast, and each
slice of texts looks up its remaining words with a join, so no frequent word is ever a shuffle key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from quarterbell.llm import batches, maxent
from quarterbell.llm.mixing import StoredWeights, train_and_average
from quarterbell.llm.words import Words, lookup_indices, split_words
from quarterbell.runtime import (
    checkpoint_without_stats,
    resolve_output_dir,
    scratch_folder,
    staged,
)

END = ""

_SUFFIX_LENGTH = 3
_SHARED_SLOT_FRACTION = 1 / 8
_MIN_TABLE_ROWS = 1 << 14
_TABLE_ROWS_PER_SQRT_TOKENS = 2
_SLICE_BYTES = 4 << 20
_COUNT_SLICE_BYTES = 12 << 20
_TOKENS_PER_TASK = 5_000_000
_TASKS_PER_CORE = 4
_MAX_BROADCAST_WORDS = 1 << 18
_LEVELS_PER_DOUBLING = 8
_POSITION_RADIX = 1 << 31
_SLICE_SCHEMA = "offsets binary, index binary, leaves binary, rare array<struct<place int, token string>>"
_SCORE_SUMS_SCHEMA = "n_tokens long, n_known long, log_mass double, log_rates double"


class SlotMapping(NamedTuple):
    """Maps tokens to slots.

    ``numbers`` holds the slot IDs of ``words``, then of ``endings`` (suffixes), then the fallback
    slot for all other tokens.
    """

    words: pa.Array
    endings: pa.Array
    numbers: np.ndarray
    mass: np.ndarray

    def of(self, tokens: Words) -> np.ndarray:
        word_idx = lookup_indices(tokens.distinct, self.words)
        suffix_idx = lookup_indices(
            pc.utf8_slice_codeunits(tokens.distinct, -_SUFFIX_LENGTH), self.endings
        )
        shared_idx = np.where(suffix_idx >= 0, len(self.words) + suffix_idx, -1)
        return self.numbers[np.where(word_idx >= 0, word_idx, shared_idx)][tokens.index]


class LeafTrees(NamedTuple):
    """The trees under the shared slots, with ``mass`` and ``parents`` in the format ``maxent`` expects.

    ``numbers`` holds the leaf IDs of the frequent ``words``. ``others`` holds each slot's fallback
    leaf for any other word: the slot itself if it is not shared, otherwise its unknown-word leaf.
    A leaf's mass is its word's count plus 1.
    """

    words: pa.Array
    numbers: np.ndarray
    others: np.ndarray
    mass: maxent.CompressedMasses
    parents: np.ndarray

    def of(self, tokens: Words, slots: SlotMapping) -> np.ndarray:
        word_idx = lookup_indices(tokens.distinct, self.words)
        is_missing = word_idx < 0
        leaf_ids = np.append(self.numbers, 0)[word_idx]
        leaf_ids[is_missing] = self.others[
            slots.of(_vocabulary_as_words(tokens.distinct.filter(is_missing)))
        ]
        return leaf_ids[tokens.index]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    ``counts`` (token, count, leaf) stays distributed, and each task loads the ``stored`` weights.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    slots: SlotMapping
    leaves: LeafTrees
    stored: StoredWeights

    @property
    def weights(self) -> np.ndarray:
        """All weights, loaded into the current process."""
        return self.stored.load()[0]


def fit_language_model(
    docs: DataFrame,
    width: int = 64,
    table_rows: int | None = None,
    mixing_steps: int = 3,
    broadcast_words: int = _MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Count the tokens in ``docs``, then train on all of them for one epoch.

    The model has ``width`` classes of ``width`` slots, and ``table_rows`` hashed rows per feature
    and step type. By default ``table_rows`` grows with the square root of the token count, as
    vocabulary size does. Training uses iterative parameter mixing (McDonald et al., 2010): in each
    of the ``mixing_steps``, tasks take gradient steps on their shard and the updates are averaged.
    At most ``broadcast_words`` frequent tokens are broadcast; this does not affect the fitted model.
    An empty corpus yields a model with only the unknown token, which has probability 1.
    """
    spark = docs.sparkSession
    texts = docs.select(batches.sanitize_text().alias("text"))
    with staged(_count_tokens(texts)) as token_counts:
        totals = token_counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"))
        n_tokens, n_distinct = totals.first()
        slots = _choose_slots(token_counts, width * width, n_tokens + n_distinct)
        counts, leaves = _assign_leaves(token_counts, slots, width, broadcast_words)
    if table_rows is None:
        table_rows = _MIN_TABLE_ROWS + _TABLE_ROWS_PER_SQRT_TOKENS * math.isqrt(
            n_tokens
        )
    weights = StoredWeights(maxent.N_TABLES * table_rows, width)
    # Each task emits an update as large as the model, so coalesce small partitions.
    max_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    n_tasks = min(n_tokens // (mixing_steps * _TOKENS_PER_TASK) + 1, max_tasks)
    trees = spark.sparkContext.broadcast((slots, leaves))
    with scratch_folder(spark) as scratch_dir:
        for step in range(mixing_steps):
            step_texts = texts.filter(
                F.pmod(F.xxhash64("text"), F.lit(mixing_steps)) == step
            )
            output_dir = (
                f"{scratch_dir}/{step}"
                if step < mixing_steps - 1
                else resolve_output_dir(spark, None)
            )
            with staged(_encode_slices(step_texts.coalesce(n_tasks), trees)) as slices:
                slices = _join_rare_leaves(slices, counts).repartitionById(
                    n_tasks, "task"
                )
                train_fn = partial(_train_partition, trees, step)
                weights = train_and_average(
                    slices.sortWithinPartitions("id"), train_fn, weights, output_dir
                )
    trees.destroy()
    return LanguageModel(counts, n_tokens, n_distinct, slots, leaves, weights)


def score_texts(
    docs: DataFrame, model: LanguageModel, broadcast_words: int = _MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score) for every row of ``docs``.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is the same under
    an add-one smoothed unigram model. An empty or null text consists of just the end token. At most
    ``broadcast_words`` frequent tokens are broadcast and the rest are joined, so all counts are exact.
    """
    words, leaf_ids = _collect_frequent_leaves(model.counts, broadcast_words)
    leaves = model.leaves._replace(words=words, numbers=leaf_ids)
    weights = model.stored
    trees = docs.sparkSession.sparkContext.broadcast((model.slots, leaves))
    texts = batches.select_id_and_text(docs)
    schema = StructType([texts.schema[0], *StructType.fromDDL(_SCORE_SUMS_SCHEMA)])
    with staged(_encode_slices(texts, trees)) as slices:
        slices = _join_rare_leaves(slices, model.counts)
        scored_df = checkpoint_without_stats(
            slices.mapInArrow(partial(_score_partition, trees, weights), schema)
        )
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return scored_df.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("log_mass") - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("log_mass") + F.col("log_rates")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> Words:
    words = split_words(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END], words.distinct.type)]),
        np.insert(words.index, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _vocabulary_as_words(tokens: pa.Array) -> Words:
    return Words(tokens, np.arange(len(tokens)), np.array([0, len(tokens)]))


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    token_bytes = tokens.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64).view(
        np.int64
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> batches.Columns:
        tokens = _tokenize(batch["text"])
        return {"token": tokens.distinct, "count": np.bincount(tokens.index)}

    partial_counts = batches.map_slices(
        texts, "text", count_batch, "token string, count long", _COUNT_SLICE_BYTES
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _collect_top_tokens(counts: DataFrame, n_rows: int) -> pa.Table:
    return counts.orderBy(F.desc("count"), "token").limit(n_rows).toArrow()


def _collect_frequent_leaves(
    counts: DataFrame, max_rows: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect at most ``max_rows`` of the most frequent tokens, with their leaf IDs.

    The cutoff comes from a histogram, because a large top-k would be merged in a single task.
    """
    bucket = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(n_rows for _, n_rows in histogram)
    excluded_buckets = (
        value
        for (value, _), total in zip(histogram, running_totals)
        if total > max_rows
    )
    frequent = (
        counts.filter(bucket > next(excluded_buckets, -1))
        .select("token", "leaf")
        .toArrow()
    )
    return frequent["token"].combine_chunks(), frequent["leaf"].to_numpy()


def _choose_slots(counts: DataFrame, n_slots: int, known_mass: int) -> SlotMapping:
    """Assign slots to the top words and suffixes, sorted by reversed string so classes hold similar words."""
    n_suffixes = int(n_slots * _SHARED_SLOT_FRACTION)
    top_words = _collect_top_tokens(counts, n_slots - n_suffixes - 1)
    top_words_df = F.broadcast(
        counts.sparkSession.createDataFrame(top_words, counts.schema)
    )
    suffix = F.right("token", F.lit(_SUFFIX_LENGTH)).alias("token")
    by_suffix = counts.join(top_words_df, "token", "left_anti").groupBy(suffix)
    top_suffixes = _collect_top_tokens(
        by_suffix.agg(F.sum(F.col("count") + 1).alias("count")), n_suffixes
    )
    names = [*top_words["token"].to_pylist(), *top_suffixes["token"].to_pylist(), ""]
    named_mass = (
        np.concatenate(
            [top_words["count"].to_numpy(), top_suffixes["count"].to_numpy()]
        )
        + 1
    )
    fallback_mass = known_mass + len(top_suffixes) + 1 - named_mass.sum()
    slot_ids = np.argsort(sorted(range(len(names)), key=lambda i: names[i][::-1]))
    mass = np.zeros(n_slots)
    mass[slot_ids] = np.append(named_mass, fallback_mass)
    return SlotMapping(
        top_words["token"].combine_chunks(),
        top_suffixes["token"].combine_chunks(),
        slot_ids,
        mass,
    )


def _sort_in_leaf_order(counts: DataFrame, slots: SlotMapping) -> DataFrame:
    """Add each word's ``slot`` and sort into range partitions.

    ``part`` is the partition ID, and ``place`` is a row ID that is consecutive within a partition.
    """

    def assign_slots(tokens: pa.Array) -> batches.Columns:
        return {
            "token": tokens,
            "hash": _hash_tokens(tokens),
            "slot": slots.of(_vocabulary_as_words(tokens)),
        }

    words = batches.map_values(
        counts, "token", assign_slots, "token string, hash long, slot long"
    )
    words = words.orderBy("slot", F.desc("count"), "hash", "token").drop("hash")
    id_columns = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    return words.withColumns(id_columns)


def _assign_leaves(
    counts: DataFrame, slots: SlotMapping, width: int, broadcast_words: int
) -> tuple[DataFrame, LeafTrees]:
    """Return ``counts`` with a ``leaf`` column added, and the leaf trees.

    Leaves within a slot are assigned by descending count, so its tree depends only on how many words
    have each count. Only that histogram is collected; it grows with the square root of the token count.
    """
    with staged(_sort_in_leaf_order(counts, slots)) as words:
        histogram = (
            words.groupBy("slot", "count").agg(F.count("*").alias("n_words")).toArrow()
        )
        fallback_leaves, mass, parents = _build_trees(histogram, slots, width)
        slot_ends = pa.table(
            {"slot": np.arange(len(fallback_leaves)), "end": fallback_leaves}
        )
        # The exclusive end of a slot's leaves is its unknown-word leaf, or slot + 1 if it has no tree.
        end = F.col("end") + (F.col("end") == F.col("slot")).cast("long")
        partition_stats = words.groupBy("slot", "part").agg(
            F.count("*").alias("n_words"), F.min("place").alias("first")
        )
        n_remaining = F.sum("n_words").over(
            Window.partitionBy("slot").orderBy(F.desc("part"))
        )
        partition_stats = partition_stats.join(
            F.broadcast(counts.sparkSession.createDataFrame(slot_ends)), "slot"
        )
        leaf_offsets = partition_stats.select(
            "slot", "part", (end - n_remaining - F.col("first")).alias("shift")
        )
        leaf = (F.col("place") + F.col("shift")).alias("leaf")
        words = words.join(F.broadcast(leaf_offsets), ["slot", "part"])
        counts = checkpoint_without_stats(words.select("token", "count", leaf))
    return counts, LeafTrees(
        *_collect_frequent_leaves(counts, broadcast_words),
        fallback_leaves,
        mass,
        parents,
    )


def _build_trees(
    histogram: pa.Table, slots: SlotMapping, width: int
) -> tuple[np.ndarray, maxent.CompressedMasses, np.ndarray]:
    """Build a minimum-depth tree for each shared slot, with frequent words closest to the root."""
    histogram = histogram.sort_by([("slot", "ascending"), ("count", "descending")])
    run_slots, counts, n_words = (column.to_numpy() for column in histogram.columns)
    offsets = batches.sizes_to_offsets(
        np.bincount(run_slots, minlength=len(slots.mass))
    )
    fallback_leaves = np.arange(len(slots.mass))
    n_nodes = len(slots.mass)
    rows = [slots.mass.reshape(width, width)]
    new_row_masks = [np.ones(width, bool)]
    parents = []
    for slot in slots.numbers[len(slots.words) :]:
        runs = slice(offsets[slot], offsets[slot + 1])
        n_leaves = np.append(n_words[runs], 1)
        new_rows, is_new_row = _build_complete_tree(
            np.append(counts[runs], 0) + 1, n_leaves, width
        )
        n_internal = len(is_new_row)
        if n_internal:
            fallback_leaves[slot] = n_nodes + n_internal + n_leaves.sum() - 2
        rows.append(new_rows)
        new_row_masks.append(is_new_row)
        parents.append(np.append(slot, n_nodes + np.arange(n_internal))[:n_internal])
        n_nodes += n_internal * width
    mass = maxent.CompressedMasses(
        np.concatenate(rows), np.cumsum(np.concatenate(new_row_masks)) - 1
    )
    return fallback_leaves, mass, np.concatenate(parents)


def _build_complete_tree(
    leaf_mass: np.ndarray, n_leaves: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a complete tree: internal nodes in level order, then ``n_leaves`` of each ``leaf_mass``.

    Returns the rows of child masses, and a mask of whether each internal node starts a new row or
    reuses the previous one.
    """
    n_internal = -(-(n_leaves.sum() - 1) // (width - 1))
    run_starts = n_internal + batches.sizes_to_offsets(n_leaves)
    cum_mass = batches.sizes_to_offsets(leaf_mass * n_leaves)
    child_starts = 1 + width * np.arange(n_internal + 1)
    internal_mass = child_leaf_mass = np.diff(
        np.interp(child_starts, run_starts, cum_mass)
    )
    while n_internal and internal_mass[0] < cum_mass[-1]:
        internal_mass = child_leaf_mass + np.bincount(
            np.arange(n_internal - 1) // width, internal_mass[1:], n_internal
        )
    run_mass = np.concatenate([internal_mass, leaf_mass, [0]])
    find_run = partial(
        np.searchsorted, np.append(np.arange(n_internal), run_starts)[1:], side="right"
    )
    is_new_row = np.ones(n_internal, bool)
    is_new_row[1:] = find_run(child_starts[:-2]) != find_run(child_starts[2:] - 1)
    return (
        run_mass[find_run(child_starts[:-1][is_new_row, None] + np.arange(width))],
        is_new_row,
    )


def _encode_slices(texts: DataFrame, trees: Broadcast) -> DataFrame:
    """Encode each slice of ``texts`` as one row: tokens in ``Words`` layout, other columns as arrays.

    ``leaves`` holds the leaf IDs of the distinct tokens. Tokens listed in ``rare`` get an
    unknown-word leaf as a placeholder.
    """
    passthrough_fields = [
        StructField(field.name, ArrayType(field.dataType))
        for field in texts.drop("text").schema
    ]

    def encode_batch(batch: pa.RecordBatch) -> batches.Columns:
        slots, leaves = trees.value
        tokens = _tokenize(batch["text"])
        leaf_ids = leaves.of(_vocabulary_as_words(tokens.distinct), slots)
        rare_idx = np.flatnonzero(leaves.mass[leaf_ids] == 1).astype(np.int32)
        rare_words = tokens.distinct.take(rare_idx)
        list_columns = {field.name: batch[field.name] for field in passthrough_fields}
        list_columns = {
            "rare": pa.StructArray.from_arrays(
                [rare_idx, rare_words], ["place", "token"]
            ),
            **list_columns,
        }
        int_columns = {
            "offsets": tokens.offsets,
            "index": tokens.index,
            "leaves": leaf_ids,
        }
        return {
            **{
                name: pa.array([_byte_shuffle(values)])
                for name, values in int_columns.items()
            },
            **{
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            },
        }

    schema = StructType([*StructType.fromDDL(_SLICE_SCHEMA), *passthrough_fields])
    id_columns = {"task": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
    return batches.map_slices(
        texts, "text", encode_batch, schema, _SLICE_BYTES
    ).withColumns(id_columns)


def _join_rare_leaves(slices: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``rare`` with ``found``, which packs each in-vocabulary word's leaf and index into a long."""
    matched_df = slices.select("id", F.inline("rare")).join(
        counts.hint("shuffle_hash"), "token"
    )
    packed_leaves = F.collect_list(
        F.col("leaf") * _POSITION_RADIX + F.col("place")
    ).alias("found")
    return slices.drop("rare").join(
        matched_df.groupBy("id").agg(packed_leaves).hint("merge"), "id", "left"
    )


def _decode_slices(
    parts: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, Words, np.ndarray]]:
    """Yield each row of ``_join_rare_leaves`` with its tokens and the distinct tokens' leaf IDs."""
    for batch in parts:
        for row in batch.to_struct_array():
            leaf_ids = _byte_unshuffle(row["leaves"])
            if row["found"].is_valid:
                rare_leaf_ids, rare_idx = np.divmod(
                    row["found"].values.to_numpy(), _POSITION_RADIX
                )
                leaf_ids[rare_idx] = rare_leaf_ids
            yield row, Words(
                None, _byte_unshuffle(row["index"]), _byte_unshuffle(row["offsets"])
            ), leaf_ids


def _byte_shuffle(numbers: np.ndarray) -> bytes:
    """Group bytes by significance and compress with zstd; the high-order bytes compress very well."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(np.concatenate(planes), "zstd", asbytes=True)


def _byte_unshuffle(compressed: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(
        pa.input_stream(compressed.as_buffer(), "zstd").read(), np.uint8
    )
    return np.stack(planes.reshape(4, -1), axis=1).ravel().view("<u4").astype(np.int64)


def _train_partition(
    trees: Broadcast,
    seed: int,
    parts: Iterator[pa.RecordBatch],
    weights: np.ndarray,
    visits: np.ndarray,
) -> None:
    _, leaves = trees.value
    model = maxent.MaxEnt(leaves.mass, weights, leaves.parents)
    rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
    for _, tokens, leaf_ids in _decode_slices(parts):
        model.learn(tokens, leaf_ids[tokens.index], visits, rng)


def _score_partition(
    trees: Broadcast, weights: StoredWeights, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (_, leaves), scorer = trees.value, None
    for row, tokens, leaf_ids in _decode_slices(parts):
        scorer = scorer or maxent.MaxEnt(leaves.mass, weights.load()[0], leaves.parents)
        mass = leaves.mass[leaf_ids]
        doc_starts = tokens.offsets[:-1]
        sums = {
            "doc_id": row["doc_id"].values,
            "n_tokens": tokens.sizes,
            "n_known": np.add.reduceat(
                (mass > 1)[tokens.index], doc_starts, dtype=np.int64
            ),
            "log_mass": np.add.reduceat(np.log10(mass)[tokens.index], doc_starts),
            "log_rates": np.add.reduceat(
                scorer.log10_rates(tokens, leaf_ids[tokens.index]), doc_starts
            ),
        }
        yield pa.record_batch(sums)
    batches.release_memory()
