WITH runs AS (SELECT DISTINCT * FROM job_runs),
spans AS (
    SELECT cluster_name, queue_name, 'waiting' AS kind, submit_time_gmt AS opens, start_time_gmt AS closes, 1 AS size
    FROM runs WHERE submit_time_gmt < start_time_gmt
    UNION ALL
    SELECT cluster_name, queue_name, 'slots', start_time_gmt, finish_time_gmt, coalesce(num_slots, 1)
    FROM runs WHERE start_time_gmt < finish_time_gmt
),
hours AS MATERIALIZED (
    SELECT *, row_number() OVER () AS cell
    FROM (SELECT DISTINCT cluster_name, queue_name FROM runs),
        (SELECT DISTINCT make_date(year, month, day) + to_hours(h) AS hour_start FROM runs, range(24) AS r(h))
),
clipped AS (
    SELECT cell, kind, size, hour_start + INTERVAL 1 HOUR AS hour_end,
        greatest(opens, hour_start) AS begins, least(closes, hour_end) AS ends
    FROM hours h
    JOIN spans s ON h.cluster_name IS NOT DISTINCT FROM s.cluster_name AND h.queue_name IS NOT DISTINCT FROM s.queue_name
        AND opens < hour_start + INTERVAL 1 HOUR AND closes > hour_start
),
instants AS (
    SELECT cell, begins AS instant FROM clipped
    UNION SELECT cell, ends FROM clipped WHERE ends < hour_end
    UNION SELECT cell, hour_start FROM hours
),
levels AS (
    SELECT i.cell, sum(if(kind = 'slots', size, 0)) AS slots, sum(if(kind = 'waiting', 1, 0)) AS waiting
    FROM instants i LEFT JOIN clipped c ON i.cell = c.cell AND begins <= instant AND instant < ends
    GROUP BY i.cell, instant
),
peaks AS (SELECT cell, max(slots)::BIGINT AS peak_slots, max(waiting)::BIGINT AS peak_waiting FROM levels GROUP BY cell),
means AS (
    SELECT cell,
        sum(if(kind = 'slots', size, 0) * (epoch_us(ends) - epoch_us(begins))) / 3.6e9 AS slots,
        sum(if(kind = 'waiting', 1, 0) * (epoch_us(ends) - epoch_us(begins))) / 3.6e9 AS waiting
    FROM clipped GROUP BY cell
)
SELECT cluster_name, queue_name, hour_start,
    coalesce(slots, 0) AS mean_slots, peak_slots, coalesce(waiting, 0) AS mean_waiting, peak_waiting
FROM hours JOIN peaks USING (cell) LEFT JOIN means USING (cell)
