"""Shopper profiles, backfilled once from historical events and updated incrementally from the stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, max_by, min_by, struct, when

from shoptide.functions.events import BUY, VIEW, has_behavior, all_not_null
from shoptide.functions.time import EVENT_TIME, epoch_ms, local_day
from shoptide.operators.skew import broadcast_join_if_small
from shoptide.sources.feeds import USER_BEHAVIOR, column_names
from shoptide.sources.files import join
from shoptide.sources.logs import BEHAVIOR_LINES
from shoptide.sources.tables import SummaryTable
from shoptide.streaming.job import MicroBatch, StreamConfig, StreamJob

_HISTORY_NAME = "history"
_ACTIVITY_SCHEMA = "user_id bigint, day date, viewed int, first_ms bigint, last_ms bigint, views bigint, buys bigint"
_PROFILE_SCHEMA = (
    "user_id bigint, first_ms bigint, last_ms bigint, active_days bigint, views bigint, buys bigint,"
    " top_category_id int"
)


def shopper_profiles(
    spark: SparkSession, config: StreamConfig, history: str | None = None
) -> StreamJob:
    """Maintain one profile per shopper, backfilling from the typed events in the ``history`` directory.

    Each batch upserts only the profiles of the shoppers it contains. The backfill happens only on the first run.
    """
    job = StreamJob(spark, config)
    job.claim("profiles")
    activity = SummaryTable(
        spark, join(config.checkpoint, "activity"), _ACTIVITY_SCHEMA, _merge_activity
    )
    profiles = _profile_table(spark, config.output)
    if history and not profiles.has(_HISTORY_NAME):
        if profiles.loads():
            raise RuntimeError("the history must be given in the job's first run")
        activity.add(
            _aggregate_activity(USER_BEHAVIOR.read(spark, history).distinct()),
            _HISTORY_NAME,
        )
        profiles.add(_build_profiles(activity.read_parts(), revision=-1), _HISTORY_NAME)

    def upsert_profiles(batch: MicroBatch) -> None:
        activity.add(_aggregate_activity(batch.rows), batch.name)
        affected_activity = broadcast_join_if_small(
            activity.read_parts(),
            batch.rows.select("user_id").distinct(),
            ["user_id"],
            "semi",
        )
        profiles.add(_build_profiles(affected_activity, batch.id), batch.name)

    job.for_each_batch(
        job.read_events(BEHAVIOR_LINES, with_invalid=True), upsert_profiles
    )
    return job.run()


def read_profiles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current profiles from a job's output directory."""
    return (
        _profile_table(spark, output_dir).read().select(*column_names(_PROFILE_SCHEMA))
    )


def _profile_table(spark: SparkSession, output_dir: str) -> SummaryTable:
    def get_latest_profiles(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("user_id")
            .agg(max_by(struct(*df.columns), "revision").alias("row"))
            .select("row.*")
        )

    return SummaryTable(
        spark,
        join(output_dir, "profiles"),
        f"{_PROFILE_SCHEMA}, revision bigint",
        get_latest_profiles,
    )


def _aggregate_activity(events: DataFrame) -> DataFrame:
    """Compute the mergeable partial aggregates for profiles, per shopper, day and ``viewed`` category."""
    return _merge_activity(
        events.filter(all_not_null("user_id", EVENT_TIME)).select(
            "user_id",
            local_day().alias("day"),
            when(has_behavior(VIEW), col("category_id")).alias("viewed"),
            epoch_ms().alias("first_ms"),
            epoch_ms().alias("last_ms"),
            when(has_behavior(VIEW), 1).otherwise(0).alias("views"),
            when(has_behavior(BUY), 1).otherwise(0).alias("buys"),
        )
    )


def _merge_activity(activity: DataFrame) -> DataFrame:
    return activity.groupBy("user_id", "day", "viewed").agg(*_activity_aggregates())


def _activity_aggregates() -> list[Column]:
    return [
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("views").alias("views"),
        F.sum("buys").alias("buys"),
    ]


def _build_profiles(activity: DataFrame, revision: int) -> DataFrame:
    totals = activity.groupBy("user_id").agg(
        *_activity_aggregates(), count_distinct("day").alias("active_days")
    )
    top_categories = (
        activity.filter(all_not_null("viewed"))
        .groupBy("user_id", "viewed")
        .agg(F.sum("views").alias("views"))
        .groupBy("user_id")
        .agg(min_by("viewed", struct(-col("views"), "viewed")).alias("top_category_id"))
    )
    return totals.join(top_categories, "user_id", "left").withColumn(
        "revision", lit(revision).cast("bigint")
    )
