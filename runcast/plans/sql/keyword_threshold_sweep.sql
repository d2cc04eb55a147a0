-- uses: temporal_split, feature_table, frequent_tools, keyword_precision
WITH thresholds AS (SELECT unnest([50, 70, 80, 85, 90, 95]) AS threshold_percent),
claims AS (
    SELECT tool, word, n_with_tool, n_jobs FROM keyword_precision
    UNION ALL
    SELECT tool, tool, 1, 1 FROM frequent_tools
),
owners AS (
    SELECT threshold_percent, word, max(tool) AS tool
    FROM thresholds JOIN claims ON 100 * n_with_tool > threshold_percent * n_jobs
    GROUP BY ALL
),
jobs AS (
    SELECT row_sha2, job_cmd, list_sort(list_distinct([replace(name, ' ', '') FOR name IN tool])) AS logged
    FROM temporal_split JOIN feature_table USING (row_sha2)
    WHERE split = 'test' AND tool IS NOT NULL
),
tags AS (
    SELECT threshold_percent, row_sha2, list_sort(list(DISTINCT tool)) = any_value(logged) AS exact
    FROM (SELECT *, unnest(regexp_extract_all(job_cmd, '[\p{L}\p{Nl}\p{No}]{2,}')) AS word FROM jobs)
    JOIN owners USING (word)
    GROUP BY ALL
)
SELECT threshold_percent,
    (SELECT count(*) FROM owners o WHERE o.threshold_percent = t.threshold_percent) AS n_keywords,
    (SELECT count(*) FROM jobs) AS n_test, count(row_sha2) AS n_tagged, count(*) FILTER (exact) AS n_exact
FROM thresholds t LEFT JOIN tags USING (threshold_percent)
GROUP BY threshold_percent
