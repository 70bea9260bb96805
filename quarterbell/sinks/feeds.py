"""Publish events as iCalendar files with stable names for subscribers.

Each feed must be a single file, and one feed may hold most of the events. To avoid skew, events
are range-partitioned evenly regardless of feed boundaries, then sorted and rendered, and each
partition is written to a segment file. Feed files are assembled by copying byte ranges from the
segments, in constant memory. Files are published only after all of them are complete.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbell.functions.ical import CALENDAR_FOOTER, build_calendar_header, vevent
from quarterbell.runtime import checkpoint_without_stats, get_shuffle_partitions
from quarterbell.sources.landed import list_files
from quarterbell.storage import Storage, open_in_task

_SEGMENT_SCHEMA = (
    "feed string, range_no bigint, segment string, start bigint, size bigint"
)
_COPY_BUFFER_BYTES = 8 << 20
_MAX_FILE_NAME_LENGTH = 200


def publish_feed(
    events: DataFrame,
    path: str,
    name: str = "Market events",
    stamp: datetime | None = None,
) -> None:
    """Write ``events`` (uid, summary, event_date) to one file, replacing it atomically."""
    spark = events.sparkSession
    storage = Storage(spark, str(path))
    path = storage.qualify(str(path))
    feed_names = spark.range(1, numPartitions=1).select(F.lit(name).alias("feed"))
    with storage.staging_folder(posixpath.dirname(path)) as staging:
        release_dir = _write_files(
            events.withColumn("feed", F.lit(name)), feed_names, staging, stamp
        )
        storage.replace_file(f"{release_dir}/{feed_file_name(name)}", path)


def publish_feeds(
    events: DataFrame,
    output_dir: str,
    feed_names: DataFrame | None = None,
    stamp: datetime | None = None,
) -> str:
    """Write one file per ``feed`` in ``events`` to ``<output_dir>/current`` and return that path.

    Feeds in ``feed_names`` get a file even if they have no events. On a rerun each file is replaced
    by its own atomic rename, so subscribers always see either the old or the new version. Feeds
    missing from the new release are then moved to ``<output_dir>/ended``.
    """
    spark = events.sparkSession
    current_dir = f"{output_dir}/current"
    storage = Storage(spark, str(output_dir))
    with storage.staging_folder(output_dir) as staging:
        release_dir = _write_files(events, feed_names, staging, stamp)
        if not storage.exists(current_dir):
            storage.move(release_dir, current_dir)
            return current_dir
        new_files = checkpoint_without_stats(list_files(spark, release_dir))
        stale_files = checkpoint_without_stats(
            list_files(spark, current_dir).join(new_files, "path", "left_anti")
        )
        _move_files(new_files, release_dir, storage.qualify(current_dir))
        _move_files(
            stale_files,
            storage.qualify(current_dir),
            storage.qualify(f"{output_dir}/ended"),
        )
    return current_dir


def feed_file_name(feed: str) -> str:
    """Return a unique, filesystem-safe name for ``feed`` that is not treated as a hidden file."""
    name = quote(feed, safe="").replace(".", "%2E").replace("_", "%5F")
    if not 0 < len(name) <= _MAX_FILE_NAME_LENGTH:
        name = f"{hashlib.sha256(feed.encode()).hexdigest()}.sha256"
    return f"{name}.ics"


def _write_files(
    events: DataFrame,
    feed_names: DataFrame | None,
    staging: str,
    stamp: datetime | None,
) -> str:
    storage = Storage(events.sparkSession, staging)
    storage.make_folder(f"{staging}/release")
    sort_cols = ["feed", "event_date", "uid"]
    partitioned = events.select(*sort_cols, "summary").repartitionByRange(*sort_cols)
    rendered = partitioned.sortWithinPartitions(*sort_cols).select(
        "feed",
        F.spark_partition_id().alias("range_no"),
        vevent("uid", "summary", "event_date", stamp or datetime.now(UTC)).alias(
            "text"
        ),
    )
    chunks = rendered.mapInArrow(
        partial(_write_segment, staging=staging), _SEGMENT_SCHEMA
    )
    if feed_names is not None:
        chunks = chunks.unionByName(feed_names.select("feed"), allowMissingColumns=True)
    # These rows are tiny but represent whole files, so set the partition count explicitly.
    chunks = chunks.repartition(get_shuffle_partitions(events.sparkSession), "feed")
    # A feed has at most one chunk per range partition.
    chunk = F.when(F.col("size") > 0, F.struct("range_no", "segment", "start", "size"))
    feeds = chunks.groupBy("feed").agg(
        F.sort_array(F.collect_list(chunk)).alias("pieces")
    )
    written = feeds.withColumn("header", build_calendar_header("feed")).mapInArrow(
        partial(_assemble_files, staging=staging), "feed string"
    )
    written.write.format("noop").mode("append").save()
    return f"{staging}/release"


def _write_segment(
    batches: Iterator[pa.RecordBatch], staging: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition's events to a segment file and yield each feed's byte range.

    Each task attempt writes its own file.
    """
    fs, staging_dir = open_in_task(staging)
    segment, chunks = uuid.uuid4().hex, {}
    with fs.open_output_stream(
        f"{staging_dir}/{segment}", buffer_size=_COPY_BUFFER_BYTES
    ) as output:
        for batch in batches:
            rows = zip(
                batch["feed"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
            )
            for feed, events in groupby(rows, key=lambda row: row[0]):
                location = {
                    "range_no": batch["range_no"][0].as_py(),
                    "segment": segment,
                }
                chunk = chunks.setdefault(
                    feed, {"feed": feed, **location, "start": output.tell()}
                )
                output.write(b"".join(text for _, text in events))
                chunk["size"] = output.tell() - chunk["start"]
    if chunks:
        yield pa.RecordBatch.from_pylist(list(chunks.values()))


def _assemble_files(
    batches: Iterator[pa.RecordBatch], staging: str
) -> Iterator[pa.RecordBatch]:
    """Assemble each feed in a temporary file, then move it to the release directory."""
    fs, staging_dir = open_in_task(staging)
    for batch in batches:
        for feed in batch.to_pylist():
            tmp_path = f"{staging_dir}/{uuid.uuid4().hex}"
            with fs.open_output_stream(tmp_path) as output:
                output.write(feed["header"].encode())
                for chunk in feed["pieces"]:
                    end = chunk["start"] + chunk["size"]
                    with fs.open_input_file(
                        f"{staging_dir}/{chunk['segment']}"
                    ) as segment:
                        for offset in range(chunk["start"], end, _COPY_BUFFER_BYTES):
                            output.write(
                                segment.read_at(
                                    min(_COPY_BUFFER_BYTES, end - offset), offset
                                )
                            )
                output.write(CALENDAR_FOOTER.encode())
            fs.move(tmp_path, f"{staging_dir}/release/{feed_file_name(feed['feed'])}")
        yield batch.select(["feed"])


def _move_files(listed: DataFrame, source: str, target: str) -> None:
    """Move the ``listed`` files from ``source`` to ``target``, overwriting existing files."""

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, source_dir), (_, target_dir) = open_in_task(source), open_in_task(target)
        for batch in batches:
            fs.create_dir(target_dir)
            for path in batch["path"].to_pylist():
                # An earlier attempt of this task may have already moved the file.
                if fs.get_file_info(source_dir + path).is_file:
                    fs.move(source_dir + path, target_dir + path)
            yield batch

    paths_df = listed.select("path").repartition(
        get_shuffle_partitions(listed.sparkSession), "path"
    )
    paths_df.mapInArrow(move_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
