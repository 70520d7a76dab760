-- Each key classified for the first run against the stored open versions.
WITH first_run AS (SELECT run_id, run_ts FROM (SELECT DISTINCT run_id, run_ts FROM load_run) ORDER BY run_ts, run_id LIMIT 1),
snap AS (
  SELECT DISTINCT s.entity_id, s.email, s.status, s.route_category, s.phone_type, s.ping_result,
         s.ping_ts, s.is_marketable, s.is_existing_customer, s.is_blacklisted, s.address_class, s.is_public
  FROM contact_snapshot s JOIN first_run r ON s.run_id = r.run_id
  WHERE s.delivered_at <= r.run_ts
),
hashed AS (SELECT entity_id, sha256(concat_ws('|DM_NULL_SEPERATOR|', coalesce(CAST(entity_id AS VARCHAR), 'NULL'), coalesce(email, 'NULL'), coalesce(status, 'NULL'), coalesce(route_category, 'NULL'), coalesce(phone_type, 'NULL'), coalesce(ping_result, 'NULL'), coalesce(CASE WHEN strftime(ping_ts, '%f') = '000000' THEN strftime(ping_ts, '%Y-%m-%d %H:%M:%S') ELSE strftime(ping_ts, '%Y-%m-%d %H:%M:%S.%f') END, 'NULL'), coalesce(CAST(is_marketable AS VARCHAR), 'NULL'), coalesce(CAST(is_existing_customer AS VARCHAR), 'NULL'), coalesce(CAST(is_blacklisted AS VARCHAR), 'NULL'), coalesce(address_class, 'NULL'), coalesce(CAST(is_public AS VARCHAR), 'NULL'))) AS hash_key FROM snap),
opened AS (
  SELECT entity_id, count(*) AS open_versions, list(hash_key) AS hashes
  FROM (SELECT DISTINCT entity_id, hash_key, valid_from FROM contact_history WHERE valid_to IS NULL) GROUP BY entity_id
)
SELECT coalesce(s.entity_id, o.entity_id) AS entity_id,
       CASE WHEN s.hash_key IS NULL THEN 'deleted' WHEN o.open_versions IS NULL THEN 'new'
            WHEN list_contains(o.hashes, s.hash_key) THEN 'unchanged' ELSE 'changed' END AS change,
       s.hash_key, CAST(coalesce(o.open_versions, 0) AS BIGINT) AS open_versions
FROM (SELECT DISTINCT entity_id, hash_key FROM hashed) s FULL OUTER JOIN opened o ON s.entity_id = o.entity_id
