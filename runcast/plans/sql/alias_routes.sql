-- uses: alias_map, active_aliases
SELECT typed.alias AS project_name, owner.project_id
FROM active_aliases typed LEFT JOIN alias_map owner ON owner.alias = split_part(typed.alias, '.', 1)
WHERE typed.alias IS NOT NULL
UNION
SELECT alias, split_part(alias, '.', 1) AS prefix FROM active_aliases WHERE length(prefix) = 6
