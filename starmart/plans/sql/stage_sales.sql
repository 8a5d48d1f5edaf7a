-- uses: daily_stage, load_days
SELECT * EXCLUDE (load_day) FROM daily_stage WHERE load_day = (SELECT max(load_day) FROM load_days)
