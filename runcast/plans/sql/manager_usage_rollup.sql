WITH RECURSIVE people AS (
    FROM user_snapshots WHERE ingestion_time = (SELECT max(ingestion_time) FROM user_snapshots)
),
teams(head, member) AS (
    SELECT user_name, user_name FROM people
    UNION
    SELECT head, user_name FROM teams JOIN people ON directmanagerid = member
),
own AS (
    SELECT user_name AS member, count(*) AS n_runs, sum(coalesce(job_run_time, 0) * coalesce(num_slots, 1)) AS used
    FROM (SELECT DISTINCT * FROM job_runs)
    GROUP BY user_name
)
SELECT head AS user_name, count(*) AS n_members,
    coalesce(sum(n_runs) FILTER (head = member), 0)::BIGINT AS n_own_runs,
    coalesce(sum(n_runs), 0)::BIGINT AS n_team_runs, coalesce(sum(used), 0)::BIGINT AS team_slot_seconds
FROM teams LEFT JOIN own USING (member)
GROUP BY head
