"""Job submission times in the time zone of each owner's site."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, convert_timezone, lit

from runcast.features.users import select_latest_snapshot
from runcast.functions.times import (
    half_hour_slot,
    valid_timezone_or_null,
    classify_office_hours,
    timestamp_ntz_literal,
)
from runcast.operators.lookup import lookup_join, ensure_size_stats
from runcast.sources.scratch import stage

SITE_COLUMNS = ("city", "country")


def with_site(jobs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add each job owner's city and country from the latest staff directory snapshot.

    The jobs are staged because hot-key detection scans them a second time.
    """
    sites = select_latest_snapshot(snapshots).select("user_name", *SITE_COLUMNS)
    return lookup_join(
        stage(jobs, "jobs"), ensure_size_stats(sites, "sites"), ["user_name"]
    )


def select_recent(jobs_with_site: DataFrame, now: datetime, days: int) -> DataFrame:
    """Return jobs with a non-null city and a half-hour ``submit_slot`` later than ``now`` minus ``days``."""
    bucketed = jobs_with_site.withColumn(
        "submit_slot", half_hour_slot("submit_time_gmt")
    )
    return bucketed.filter(
        col("city").isNotNull()
        & (col("submit_slot") > timestamp_ntz_literal(now - timedelta(days)))
    )


def with_local_time(jobs_with_site: DataFrame, city_timezones: DataFrame) -> DataFrame:
    """Add the site's ``timezone``, the ``local_time`` of submission and its ``office_hours`` category."""
    timezones = city_timezones.select(
        *SITE_COLUMNS, "timezone", valid_timezone_or_null("timezone").alias("_zone")
    )
    return (
        lookup_join(jobs_with_site, timezones, SITE_COLUMNS)
        .withColumn(
            "local_time", convert_timezone(lit("UTC"), col("_zone"), "submit_time_gmt")
        )
        .withColumn("office_hours", classify_office_hours("local_time"))
        .drop("_zone")
    )
