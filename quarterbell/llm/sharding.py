"""Size-balanced sharding using a fixed set of virtual slots.

Each record hashes to one of a few thousand slots, and a small, versioned map assigns slots to shards.
Rebalancing updates the map, so only records in reassigned slots change shard.

Records with equal ``group`` values, such as duplicate texts, share a slot and therefore a shard. A slot
too large for a single shard is split: its records are rehashed across all slots by their ``id``.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbell.functions.text import ColumnOrName
from quarterbell.storage import Storage

N_SLOTS = 4096

_UNASSIGNED = -1


class RecordSpec(NamedTuple):
    """Columns holding a record's group key (shared by duplicates), id and size in bytes."""

    group: ColumnOrName
    id: ColumnOrName
    size: ColumnOrName


def document_record_spec() -> RecordSpec:
    """Return a spec that groups identical texts. Size is the UTF-8 byte length (0 if null) plus one."""
    text = F.coalesce("text", F.lit(""))
    return RecordSpec(F.crc32(text), "doc_id", F.octet_length(text).cast("long") + 1)


@dataclass(frozen=True)
class SlotMap:
    """Versioned slot-to-shard assignment. ``shards`` is indexed by slot."""

    version: int
    n_shards: int
    shards: Sequence[int]
    split_slots: Sequence[int]

    def slot_of(self, spec: RecordSpec) -> Column:
        n_slots = F.lit(len(self.shards))
        group_slot = F.pmod(F.xxhash64(spec.group), n_slots)
        salted_slot = F.pmod(F.xxhash64(spec.group, spec.id), n_slots)
        return (
            F.when(group_slot.isin(*self.split_slots), salted_slot)
            .otherwise(group_slot)
            .cast("int")
        )

    def shard_of(self, spec: RecordSpec) -> Column:
        """Look up each record's shard in an array literal, which avoids a join or shuffle."""
        return F.expr(f"array({','.join(map(str, self.shards))})")[self.slot_of(spec)]


class SlotMapStore:
    """Stores each slot map version as an immutable JSON file in a directory."""

    def __init__(self, spark: SparkSession, directory: str):
        self._storage = Storage(spark, directory)
        self._folder = directory

    def versions(self) -> list[int]:
        names = (
            name.removesuffix(".json") for name in self._storage.names_in(self._folder)
        )
        return sorted(int(name) for name in names if name.isdecimal())

    def load(self, version: int) -> SlotMap:
        return SlotMap(**json.loads(self._storage.read_text(self._path(version))))

    def latest(self) -> SlotMap | None:
        versions = self.versions()
        return self.load(versions[-1]) if versions else None

    def save(self, slot_map: SlotMap) -> None:
        """Write the map atomically. Raises FileExistsError if the version already exists."""
        with self._storage.staging_folder(self._folder) as staging_dir:
            self._storage.write_text(
                f"{staging_dir}/map.json", json.dumps(asdict(slot_map))
            )
            self._storage.move(f"{staging_dir}/map.json", self._path(slot_map.version))

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:06d}.json"


def rebalance(
    df: DataFrame,
    spec: RecordSpec,
    store: SlotMapStore,
    n_shards: int,
    n_slots: int = N_SLOTS,
    tolerance: float = 0.01,
) -> SlotMap:
    """Rebalance the store's latest map for the slot sizes in ``df``, and save it if it changed.

    Slots move only while two shards differ in size by more than ``tolerance`` times the mean. Ties go to
    the lower slot or shard. Nulls hash like any other value, duplicate rows all count, and empty input
    distributes the slots evenly. ``n_slots`` only applies when the store has no map yet.
    """
    previous = store.latest() or SlotMap(0, n_shards, [_UNASSIGNED] * n_slots, [])
    if not 1 <= n_shards <= len(previous.shards):
        raise ValueError(
            f"n_shards must be from 1 to the number of slots, {len(previous.shards)}"
        )
    updated = replace(previous, n_shards=n_shards)
    slot_sizes = compute_slot_sizes(df, spec, updated)
    oversized_slots = np.flatnonzero(slot_sizes > slot_sizes.sum() / n_shards).tolist()
    if not set(oversized_slots) <= set(updated.split_slots):
        updated = replace(
            updated, split_slots=sorted({*updated.split_slots, *oversized_slots})
        )
        slot_sizes = compute_slot_sizes(df, spec, updated)
    shards = _place_unassigned_slots(np.array(updated.shards), slot_sizes, n_shards)
    updated = replace(
        updated,
        shards=_rebalance_shards(shards, slot_sizes, n_shards, tolerance).tolist(),
    )
    if updated != previous:
        updated = replace(updated, version=previous.version + 1)
        store.save(updated)
    return updated


def compute_slot_sizes(
    df: DataFrame, spec: RecordSpec, slot_map: SlotMap
) -> np.ndarray:
    """Return total bytes per slot. With partial aggregation, each task shuffles at most one row per slot."""
    slot_sizes = np.zeros(len(slot_map.shards), np.int64)
    for slot, n_bytes in (
        df.groupBy(slot_map.slot_of(spec)).agg(F.sum(spec.size)).collect()
    ):
        slot_sizes[slot] = n_bytes or 0
    return slot_sizes


def write_shards(
    df: DataFrame, spec: RecordSpec, slot_map: SlotMap, output_dir: str
) -> str:
    """Write all columns to ``output_dir/version=V/shard=S`` and return the version directory.

    Rows are repartitioned by slot, not shard, so the shard count does not limit write parallelism.
    An existing ``shard`` column is overwritten.
    """
    path = f"{output_dir}/version={slot_map.version}"
    repartitioned = df.repartition(slot_map.slot_of(spec))
    repartitioned.withColumn("shard", slot_map.shard_of(spec)).write.partitionBy(
        "shard"
    ).parquet(path)
    return path


def _place_unassigned_slots(
    shards: np.ndarray, slot_sizes: np.ndarray, n_shards: int
) -> np.ndarray:
    """Place unassigned slots, largest first, on the least-loaded shard. Balance empty slots by count."""
    is_assigned = (shards != _UNASSIGNED) & (shards < n_shards)
    loads = np.bincount(shards[is_assigned], slot_sizes[is_assigned], n_shards)
    slot_counts = np.bincount(shards[is_assigned], minlength=n_shards)
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_sizes[slot]
    ):
        shards[slot] = shard = np.argmin(loads if slot_sizes[slot] else slot_counts)
        loads[shard] += slot_sizes[slot]
        slot_counts[shard] += 1
    return shards


def _rebalance_shards(
    shards: np.ndarray, slot_sizes: np.ndarray, n_shards: int, tolerance: float
) -> np.ndarray:
    """Greedily move slots from the most- to the least-loaded shard, picking the best move each time."""
    while (
        np.ptp(loads := np.bincount(shards, slot_sizes, n_shards))
        > tolerance * loads.mean()
    ):
        load_gaps = loads[shards] - loads.min()
        gains = slot_sizes * (load_gaps - slot_sizes)
        if gains.max() <= 0:
            break
        on_source_shard = load_gaps == load_gaps[gains > 0].max()
        shards[np.argmax(gains * on_source_shard)] = np.argmin(loads)
    return shards
