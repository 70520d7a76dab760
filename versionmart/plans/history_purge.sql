-- Stored versions kept by the first run's 365-day retention.
SELECT DISTINCT * FROM contact_history
WHERE valid_to IS NULL
   OR valid_to > (SELECT min(run_ts) - INTERVAL 365 DAY FROM load_run)
