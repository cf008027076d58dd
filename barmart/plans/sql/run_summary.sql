SELECT * FROM new_runs
