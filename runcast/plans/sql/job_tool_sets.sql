-- uses: parse_tool_usage
SELECT job_description, user_name, list_sort(list(DISTINCT tool)) AS tool, list_sort(list(DISTINCT vendor)) AS vendor
FROM parse_tool_usage
GROUP BY ALL
