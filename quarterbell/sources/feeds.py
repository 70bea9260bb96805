"""Read published iCalendar feeds from a file or directory into DataFrames."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbell.functions import ical
from quarterbell.functions.labels import event_type_from_uid


def read_feed_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the events of all feeds, in no particular order."""
    events = _parse_block_fields(_read_blocks(spark, path)).filter("not is_header")
    return events.select("uid", "summary", "event_date", "kind")


def read_ordered_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Read each feed's events with ``event_pos``, their 1-based position in the file.

    Events are numbered within each input split, then offset by the row counts of the preceding
    splits, so no task holds a whole feed. Both steps reuse one shuffle, so each file is read once.
    """
    split_key = ["file", "split_start"]
    blocks = _parse_block_fields(_read_blocks(spark, path).repartition(*split_key))
    split_stats = blocks.groupBy(*split_key).agg(
        F.count("*").alias("size"),
        F.min("split_pos").alias("first_pos"),
        F.max("feed").alias("feed"),
    )
    cumulative_window = Window.partitionBy("file").orderBy("split_start")
    offsets = split_stats.select(
        *split_key,
        F.max("feed").over(cumulative_window).alias("feed"),
        (
            F.sum("size").over(cumulative_window) - F.col("size") - F.col("first_pos")
        ).alias("shift"),
    )
    numbered = (
        blocks.drop("feed")
        .join(offsets, split_key)
        .selectExpr(
            "feed",
            "int(split_pos + shift) as event_pos",
            "uid",
            "event_date",
            "summary",
        )
    )
    return numbered.filter("event_pos > 0")


def summarize_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Count the announcements and closures in each feed file, including empty feeds."""
    announcement_date = F.when(F.col("kind") == "announcement", F.col("event_date"))
    counts = (
        _parse_block_fields(_read_blocks(spark, path))
        .groupBy("file")
        .agg(
            F.max("feed").alias("feed"),
            F.count(announcement_date).alias("n_announcements"),
            F.count_if(F.col("kind") == "holiday").alias("n_closures"),
            F.min(announcement_date).alias("first_date"),
            F.max(announcement_date).alias("last_date"),
        )
    )
    return counts.drop("file")


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file header and one row per event.

    Files are split on event boundaries, so a large file is read in parallel. ``split_pos`` is
    consecutive within the input split that begins at byte offset ``split_start``.
    """
    return spark.read.text(
        str(path), lineSep=f"{ical.CRLF}BEGIN:VEVENT{ical.CRLF}"
    ).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("split_pos"),
        ical.unfold_lines("value").alias("block"),
    )


def _parse_block_fields(blocks: DataFrame) -> DataFrame:
    is_header = F.col("block").startswith("BEGIN:VCALENDAR")
    uid = ical.unescape_text(ical.extract_property_value("block", "UID"))
    event_fields = {
        "uid": uid,
        "summary": ical.unescape_text(ical.extract_property_value("block", "SUMMARY")),
        "event_date": F.to_date(
            ical.extract_property_value("block", "DTSTART"), "yyyyMMdd"
        ),
        "kind": event_type_from_uid(uid),
    }
    return blocks.withColumns(
        {
            "is_header": is_header,
            "feed": F.when(is_header, ical.extract_calendar_name("block")),
            **{name: F.when(~is_header, value) for name, value in event_fields.items()},
        }
    )
