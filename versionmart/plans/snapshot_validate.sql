-- Per manifest run: delivered, late, repeated, keyless and conflicting rows.
WITH runs AS (SELECT DISTINCT run_id, run_ts FROM load_run),
timed AS (SELECT s.*, r.run_ts FROM contact_snapshot s JOIN runs r ON s.run_id = r.run_id),
delivered AS (
  SELECT run_id, count(*) AS rows_delivered, count(*) FILTER (WHERE delivered_at > run_ts) AS rows_late
  FROM timed GROUP BY run_id
),
ontime AS (SELECT * FROM timed WHERE delivered_at <= run_ts),
ontime_n AS (SELECT run_id, count(*) AS n FROM ontime GROUP BY run_id),
snap AS (SELECT DISTINCT run_id, entity_id, email, status, route_category, phone_type, ping_result, ping_ts, is_marketable, is_existing_customer, is_blacklisted, address_class, is_public FROM ontime),
per_run AS (
  SELECT run_id, count(*) AS snapshot_rows, count(*) FILTER (WHERE entity_id IS NULL) AS null_key_rows
  FROM snap GROUP BY run_id
),
conflicts AS (
  SELECT run_id, count(*) AS conflicting_keys FROM (
    SELECT run_id, entity_id FROM snap WHERE entity_id IS NOT NULL GROUP BY run_id, entity_id HAVING count(*) > 1
  ) GROUP BY run_id
)
SELECT r.run_id,
       CAST(coalesce(d.rows_delivered, 0) AS BIGINT) AS rows_delivered,
       CAST(coalesce(d.rows_late, 0) AS BIGINT) AS rows_late,
       CAST(coalesce(o.n, 0) - coalesce(p.snapshot_rows, 0) AS BIGINT) AS rows_repeated,
       CAST(coalesce(p.null_key_rows, 0) AS BIGINT) AS null_key_rows,
       CAST(coalesce(c.conflicting_keys, 0) AS BIGINT) AS conflicting_keys,
       CAST(coalesce(p.snapshot_rows, 0) AS BIGINT) AS snapshot_rows,
       coalesce(p.snapshot_rows, 0) > 0 AND coalesce(p.null_key_rows, 0) = 0 AND coalesce(c.conflicting_keys, 0) = 0 AS valid
FROM runs r
LEFT JOIN delivered d ON d.run_id = r.run_id
LEFT JOIN ontime_n o ON o.run_id = r.run_id
LEFT JOIN per_run p ON p.run_id = r.run_id
LEFT JOIN conflicts c ON c.run_id = r.run_id
