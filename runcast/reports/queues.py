"""Queue occupancy, and simulated wait times under alternative scheduling policies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    hour,
    least,
    lit,
    when,
    zeroifnull,
)

from runcast.features.runs import deduplicate_runs, slot_count
from runcast.functions.times import calendar_day, log_date
from runcast.operators.running import running_sum, with_running_aggregates
from runcast.sources.scratch import stage

_QUEUE_KEY = ("cluster_name", "queue_name")
_OCCUPANCY_METRICS = ("slots", "waiting")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_MICROS_PER_HOUR = 3600 * 10**6


def measure_occupancy(runs: DataFrame) -> DataFrame:
    """Compute mean and peak busy slots and waiting runs per cluster, queue and hour of each log date.

    Each run emits deltas at submission, start and finish, regardless of how many hours it spans. Occupancy is
    the running sum of those deltas, and a marker event at each hour boundary captures the hour's initial value.
    """
    epoch_days = [
        (row.log_date - date(1970, 1, 1)).days
        for row in runs.select(log_date()).distinct().collect()
    ]
    queues = (
        runs.select(*_QUEUE_KEY)
        .distinct()
        .withColumn("day", explode(lit(epoch_days).cast("array<long>")))
    )
    markers = queues.selectExpr(
        *_QUEUE_KEY,
        "explode(sequence(24 * day, 24 * day + 23)) AS hour",
        "true AS is_mark",
    )
    events = _occupancy_deltas(runs).unionByName(
        markers.withColumn("at", col("hour") * _MICROS_PER_HOUR),
        allowMissingColumns=True,
    )
    net_deltas = events.groupBy(*_QUEUE_KEY, "at").agg(
        (count("is_mark") > 0).alias("is_mark"),
        *(zeroifnull(F.sum(name)).alias(name) for name in _OCCUPANCY_METRICS),
    )
    running_sums = {
        f"level_{name}": running_sum(col(name)) for name in _OCCUPANCY_METRICS
    }
    levels = with_running_aggregates(
        stage(net_deltas, "level-changes"), _QUEUE_KEY, ["at"], running_sums
    )

    agg_exprs = []
    for name in _OCCUPANCY_METRICS:
        time_weighted = f"cast(if(is_mark, level_{name}, {name}) AS decimal(19, 0)) * ({_MICROS_PER_HOUR} - pmod(at, {_MICROS_PER_HOUR}))"
        agg_exprs += [
            f"double(sum({time_weighted})) / {_MICROS_PER_HOUR} AS mean_{name}",
            f"max(level_{name}) AS peak_{name}",
        ]
    hour_start = expr(
        f"timestampadd(HOUR, (at - pmod(at, {_MICROS_PER_HOUR})) div {_MICROS_PER_HOUR}, {_EPOCH}) AS hour_start"
    )
    hourly = levels.groupBy(*_QUEUE_KEY, hour_start).agg(
        bool_or("is_mark").alias("logged"), *map(expr, agg_exprs)
    )
    return hourly.filter("logged").drop("logged")


def replay_schedules(jobs: DataFrame) -> DataFrame:
    """Simulate running each hour's submissions sequentially and return the mean wait per cluster and segment.

    The three policies order jobs by submission time, ``predicted_runtime`` and actual runtime. Ties are broken
    by earliest submission.
    """
    group_keys = ["cluster_name", "segment"]
    batch_keys = ["day", "hour"]
    priorities = "'fifo', 0D, 'predicted', predicted_runtime, 'best', target_runtime"
    queued = jobs.withColumns(
        {"day": calendar_day("submit_time_gmt"), "hour": hour("submit_time_gmt")}
    )
    queued = queued.selectExpr("*", f"stack(3, {priorities}) AS (policy, priority)")
    running_sums = {
        "done_at": running_sum(col("target_runtime")),
        "place": running_sum(lit(1)),
    }
    scheduled = with_running_aggregates(
        queued,
        ["policy", *group_keys, *batch_keys],
        ["priority", "submit_time_gmt", "row_sha2"],
        running_sums,
    )

    fifo, predicted, best = (
        expr(
            f"avg(done_at - target_runtime) FILTER (WHERE policy = '{policy}' AND priority IS NOT NULL)"
        )
        for policy in ("fifo", "predicted", "best")
    )
    # When policies tie, floating-point error must not make the optimal one look worse.
    baseline = least(fifo, predicted)
    best = when(
        (best - baseline).between(0, 1e-9 * (1 + F.abs(baseline))), baseline
    ).otherwise(best)
    return scheduled.groupBy(*group_keys).agg(
        expr("count_if(policy = 'fifo')").alias("n_jobs"),
        expr("count_if(policy = 'fifo' AND place = 1)").alias("n_batches"),
        fifo.alias("fifo_wait"),
        predicted.alias("predicted_wait"),
        best.alias("best_wait"),
    )


def _occupancy_deltas(runs: DataFrame) -> DataFrame:
    """Emit deltas at the start and end of each run's waiting and running intervals, in epoch microseconds.

    Empty intervals and intervals with a null bound are skipped.
    """
    epoch_micros = [
        expr(
            f"bigint(cast({name}_time_gmt - {_EPOCH} AS decimal(20, 6)) * 1000000)"
        ).alias(name)
        for name in ("submit", "start", "finish")
    ]
    intervals = deduplicate_runs(runs).select(
        *_QUEUE_KEY, slot_count().cast("long").alias("held"), *epoch_micros
    )
    deltas_expr = """stack(4,
        submit < start, submit, 0L, 1, submit < start, start, 0L, -1,
        start < finish, start, held, 0, start < finish, finish, -held, 0) AS (counts, at, slots, waiting)"""
    return intervals.selectExpr(*_QUEUE_KEY, deltas_expr).filter("counts")
