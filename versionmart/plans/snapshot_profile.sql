-- Per run and tracked column: rows, NULLs, distinct values and the most frequent value as text.
WITH runs AS (SELECT DISTINCT run_id, run_ts FROM load_run),
snap AS (
  SELECT DISTINCT s.run_id, s.entity_id, s.email, s.status, s.route_category, s.phone_type, s.ping_result,
         s.ping_ts, s.is_marketable, s.is_existing_customer, s.is_blacklisted, s.address_class, s.is_public
  FROM contact_snapshot s JOIN runs r ON s.run_id = r.run_id
  WHERE s.delivered_at <= r.run_ts
),
vals AS (
  SELECT run_id, 'entity_id' AS column_name, CAST(entity_id AS VARCHAR) AS value FROM snap
  UNION ALL SELECT run_id, 'email', email FROM snap
  UNION ALL SELECT run_id, 'status', status FROM snap
  UNION ALL SELECT run_id, 'route_category', route_category FROM snap
  UNION ALL SELECT run_id, 'phone_type', phone_type FROM snap
  UNION ALL SELECT run_id, 'ping_result', ping_result FROM snap
  UNION ALL SELECT run_id, 'ping_ts', CASE WHEN strftime(ping_ts, '%f') = '000000' THEN strftime(ping_ts, '%Y-%m-%d %H:%M:%S') ELSE strftime(ping_ts, '%Y-%m-%d %H:%M:%S.%f') END FROM snap
  UNION ALL SELECT run_id, 'is_marketable', CAST(is_marketable AS VARCHAR) FROM snap
  UNION ALL SELECT run_id, 'is_existing_customer', CAST(is_existing_customer AS VARCHAR) FROM snap
  UNION ALL SELECT run_id, 'is_blacklisted', CAST(is_blacklisted AS VARCHAR) FROM snap
  UNION ALL SELECT run_id, 'address_class', address_class FROM snap
  UNION ALL SELECT run_id, 'is_public', CAST(is_public AS VARCHAR) FROM snap
),
counts AS (SELECT run_id, column_name, value, count(*) AS n FROM vals GROUP BY run_id, column_name, value),
ranked AS (
  SELECT run_id, column_name, value, n,
         row_number() OVER (PARTITION BY run_id, column_name ORDER BY n DESC, value) AS rk
  FROM counts WHERE value IS NOT NULL
),
profile AS (
  SELECT run_id, column_name, sum(n) AS row_total, coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS null_count,
         count(value) AS distinct_count
  FROM counts GROUP BY run_id, column_name
)
SELECT p.run_id, p.column_name, CAST(p.row_total AS BIGINT) AS row_total, CAST(p.null_count AS BIGINT) AS null_count,
       CAST(p.distinct_count AS BIGINT) AS distinct_count, r.value AS top_value, CAST(coalesce(r.n, 0) AS BIGINT) AS top_count
FROM profile p LEFT JOIN ranked r ON r.run_id = p.run_id AND r.column_name = p.column_name AND r.rk = 1
