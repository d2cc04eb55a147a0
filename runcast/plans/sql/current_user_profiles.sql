-- uses: latest_snapshot, user_skill_sets
SELECT * EXCLUDE (ingestion_time) FROM latest_snapshot LEFT JOIN user_skill_sets USING (user_name)
