-- uses: temporal_split, feature_table
SELECT row_sha2, job_cmd, list_sort(list_distinct([replace(name, ' ', '') FOR name IN tool])) AS tools,
    array_to_string(tools, '@') AS tool_list
FROM temporal_split JOIN feature_table USING (row_sha2)
WHERE split = 'train' AND tool IS NOT NULL
