SELECT * EXCLUDE (version_code, start_date, finish_date),
    trunc((finish_date - start_date) / 7)::BIGINT AS project_length
FROM projects
WHERE version_code = 'Published' AND project_id <> '000000'
    AND pf_product_group_name NOT IN ('Support IT', 'The Support IT', 'The Demo Portfolio', 'The Archive')
