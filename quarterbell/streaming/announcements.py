"""Streaming jobs that keep earnings dates current."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbell.operators import earnings, schedules
from quarterbell.operators.announcements import (
    precedence,
    get_service_candidates,
    union_candidates,
)
from quarterbell.operators.dedup import keep_first
from quarterbell.operators.events import announcements_to_events
from quarterbell.operators.skew import salted_join
from quarterbell.operators.upserts import replace_keys
from quarterbell.runtime import cached, checkpoint_without_stats
from quarterbell.sinks.feeds import publish_feed
from quarterbell.sinks.tables import partition_by_hash, partition_by_period
from quarterbell.streaming.runner import DEFAULT_BATCH_BYTES, DEFAULT_BATCHES, StreamJob


def stream_calendar_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Keep the announcement ``events`` and their ``calendar.ics`` current as both sources land.

    Stored events remember their precedence, so a late service row still displaces a workbook row.
    The feed is published when the backlog is worked off or, when polling, after every batch.
    """
    job = StreamJob(
        spark,
        "calendar_refresh",
        data_dir,
        output_dir,
        batches,
        batch_bytes,
        poll_seconds,
    )
    table = job.table("events", partition_by_period("event_date", "year"))
    deduplicate = partial(keep_first, keys=["uid"], order=["precedence"])

    def publish() -> None:
        publish_feed(table.read(), f"{job.folder}/calendar.ics")

    def process_batch(batch: DataFrame, batch_id: int | None) -> None:
        table.merge(
            deduplicate(batch),
            lambda existing, incoming: deduplicate(existing.unionByName(incoming)),
            batch_id,
        )
        if poll_seconds:
            publish()

    candidates = union_candidates(
        job.source("api_announcements"), job.source("workbook_rows")
    )
    job.run(
        announcements_to_events(candidates, "source", precedence().alias("precedence")),
        process_batch,
    )
    publish()
    return table.read().select("uid", "event_date", "summary", "source")


def stream_reschedule_tracker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count the reschedules of each planned date as workbook editions arrive, in any order.

    A late edition can fall between any two rows of a plan, so the full history is retained. It is
    stored in the ``plan_rows`` table rather than in per-key state, so hot keys can be salted. Each
    micro-batch recomputes the affected plans, appends the changed ones to ``plan_updates``, and
    upserts them into ``plan_states``, which is returned. Only affected partitions are read.
    """
    job = StreamJob(
        spark,
        "reschedule_tracker",
        data_dir,
        output_dir,
        batches,
        batch_bytes,
        poll_seconds,
    )
    partitioning = partition_by_hash(spark, ", ".join(schedules.PLAN_KEY))
    history = job.table("plan_rows", partitioning)
    states = job.table("plan_states", partitioning)
    updates = job.table("plan_updates")

    def process_batch(batch: DataFrame, batch_id: int | None) -> None:
        with cached(batch.distinct()) as incoming:
            history.append(incoming, batch_id)
            affected_keys = incoming.select(*schedules.PLAN_KEY).distinct()
            partition_rows = history.read_touched(incoming)
            affected_rows = salted_join(
                partition_rows,
                affected_keys,
                schedules.PLAN_KEY,
                F.struct(*schedules.EDITION_ORDER),
            )
            rescheduled = checkpoint_without_stats(
                schedules.summarize_reschedules(
                    schedules.detect_reschedules(affected_rows)
                )
            )
        changed = rescheduled.join(
            states.read_touched(rescheduled), rescheduled.columns, "left_anti"
        )
        # Write the updates first: once a state is merged, it is no longer detected as changed.
        updates.append(
            changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )
        states.merge(changed, partial(replace_keys, keys=schedules.PLAN_KEY), batch_id)

    job.run(
        schedules.plan_rows(job.source("workbook_rows")).drop("company_name"),
        process_batch,
    )
    return states.read()


def stream_disclosure_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_days_late: int = 7,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Match planned earnings dates to incoming filings, appending each match to ``matches`` once.

    Rows can arrive arbitrarily late, so plans and filings never expire. They are stored in the
    ``seen`` table rather than in executor memory, and each micro-batch reads only the monthly
    partitions around its own rows.
    """
    job = StreamJob(
        spark,
        "disclosure_matches",
        data_dir,
        output_dir,
        batches,
        batch_bytes,
        poll_seconds,
    )
    matches = job.table("matches")
    seen = job.table("seen", partition_by_period("day"))
    match_window = F.sequence(
        F.date_sub("day", max_days_late), F.date_add("day", max_days_late)
    )

    def process_batch(batch: DataFrame, batch_id: int | None) -> None:
        with cached(batch.distinct()) as incoming:
            window_days = incoming.dropDuplicates(["day"]).withColumn(
                "day", F.explode(match_window)
            )
            existing = seen.read_touched(window_days).withColumn("is_new", F.lit(False))
            combined = existing.unionByName(incoming.withColumn("is_new", F.lit(True)))
            is_new = F.min("is_new").alias("is_new")
            with cached(combined.groupBy(*incoming.columns).agg(is_new)) as entries:
                # Write the matches first: once a row is in `seen`, it is no longer detected as new.
                matches.append(
                    earnings.find_new_confirmations(entries, max_days_late), batch_id
                )
                seen.append(entries.filter("is_new").drop("is_new"), batch_id)

    plans = get_service_candidates(job.source("api_announcements"))
    job.run(
        earnings.union_plans_and_filings(plans, job.source("fin_statements")),
        process_batch,
    )
    return matches.read()
