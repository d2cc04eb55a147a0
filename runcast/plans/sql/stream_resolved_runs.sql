-- uses: resolved_runs
SELECT * FROM resolved_runs
