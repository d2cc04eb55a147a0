-- uses: frequent_tools, keyword_precision
SELECT tool, keyword, bool_or(mined) AS mined
FROM (
    SELECT tool, word AS keyword, true AS mined FROM keyword_precision WHERE accepted
    UNION ALL
    SELECT tool, tool, false FROM frequent_tools
)
GROUP BY ALL
