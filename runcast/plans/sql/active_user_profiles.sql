-- uses: current_user_profiles, canonical_jobs
SELECT * FROM current_user_profiles SEMI JOIN canonical_jobs USING (user_name)
