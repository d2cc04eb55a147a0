-- uses: runtime_moving_average
SELECT * FROM runtime_moving_average
