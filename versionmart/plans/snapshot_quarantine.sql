-- Delivered rows left out of their run's snapshot or making it invalid.
WITH runs AS (SELECT DISTINCT run_id, run_ts FROM load_run),
t AS (SELECT s.*, r.run_ts AS _clock FROM contact_snapshot s LEFT JOIN runs r ON s.run_id = r.run_id),
ontime AS (SELECT * FROM t WHERE _clock IS NOT NULL AND delivered_at <= _clock AND entity_id IS NOT NULL),
conflicting AS (
  SELECT run_id, entity_id FROM (SELECT DISTINCT run_id, entity_id, email, status, route_category, phone_type, ping_result, ping_ts, is_marketable, is_existing_customer, is_blacklisted, address_class, is_public FROM ontime)
  GROUP BY run_id, entity_id HAVING count(*) > 1
)
SELECT * EXCLUDE (_clock),
       CASE WHEN _clock IS NULL THEN 'orphan' WHEN delivered_at > _clock THEN 'late' ELSE 'keyless' END AS reason
FROM t WHERE _clock IS NULL OR delivered_at > _clock OR entity_id IS NULL
UNION ALL
SELECT o.* EXCLUDE (_clock), 'conflicting' AS reason
FROM ontime o JOIN conflicting c ON o.run_id = c.run_id AND o.entity_id = c.entity_id
