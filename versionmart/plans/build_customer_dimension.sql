-- One row per key of the first load with its email.
WITH first_run AS (SELECT run_id, run_ts FROM (SELECT DISTINCT run_id, run_ts FROM load_run) ORDER BY run_ts, run_id LIMIT 1),
snap AS (
  SELECT DISTINCT s.entity_id, s.email, s.status, s.route_category, s.phone_type, s.ping_result,
         s.ping_ts, s.is_marketable, s.is_existing_customer, s.is_blacklisted, s.address_class, s.is_public
  FROM contact_snapshot s JOIN first_run r ON s.run_id = r.run_id
  WHERE s.delivered_at <= r.run_ts
),
accepted AS (
  SELECT count(*) > 0 AND count(*) FILTER (WHERE entity_id IS NULL) = 0
         AND count(*) = count(DISTINCT entity_id) AS ok
  FROM snap
),
init AS (
  SELECT entity_id, email, status, route_category, phone_type, CASE WHEN regexp_full_match(regexp_replace(ping_result, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(ping_result, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ping_result, ping_ts,
         is_marketable, is_existing_customer, is_blacklisted, address_class, is_public,
         (SELECT run_ts FROM first_run) AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, sha256(concat_ws('|DM_NULL_SEPERATOR|', coalesce(CAST(entity_id AS VARCHAR), 'NULL'), coalesce(email, 'NULL'), coalesce(status, 'NULL'), coalesce(route_category, 'NULL'), coalesce(phone_type, 'NULL'), coalesce(ping_result, 'NULL'), coalesce(CASE WHEN strftime(ping_ts, '%f') = '000000' THEN strftime(ping_ts, '%Y-%m-%d %H:%M:%S') ELSE strftime(ping_ts, '%Y-%m-%d %H:%M:%S.%f') END, 'NULL'), coalesce(CAST(is_marketable AS VARCHAR), 'NULL'), coalesce(CAST(is_existing_customer AS VARCHAR), 'NULL'), coalesce(CAST(is_blacklisted AS VARCHAR), 'NULL'), coalesce(address_class, 'NULL'), coalesce(CAST(is_public AS VARCHAR), 'NULL'))) AS hash_key
  FROM snap WHERE (SELECT ok FROM accepted)
)
SELECT entity_id, email FROM init
