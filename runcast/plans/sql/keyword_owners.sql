-- uses: keyword_dictionary
SELECT keyword, max(tool) AS tool, list_sort(list(tool)) AS claimed_by FROM keyword_dictionary GROUP BY keyword
