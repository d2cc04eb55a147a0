-- uses: feature_table, temporal_split
WITH jobs AS (
    SELECT row_sha2, if(queue_name IN ('shortq', 'mediumq'), queue_name, 'batchq') AS own_segment,
        row_sha2 IN (SELECT row_sha2 FROM temporal_split WHERE split = 'train') AS trains,
        row_sha2 IN (SELECT row_sha2 FROM temporal_split WHERE split = 'test') AS tests
    FROM feature_table
)
SELECT segment, (SELECT max(start_time_gmt::DATE) FROM feature_table) AS split_date, count(row_sha2) AS n_jobs,
    count(*) FILTER (trains) AS n_train, count(*) FILTER (tests) AS n_test,
    count(*) FILTER (NOT trains AND NOT tests) AS n_neither
FROM unnest(['shortq', 'mediumq', 'batchq', 'all']) s(segment)
LEFT JOIN jobs ON segment IN (own_segment, 'all')
GROUP BY segment
