-- The first fact table with NULL values matching the NULL members.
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
),
phone AS (SELECT phone_type, CAST(row_number() OVER (ORDER BY phone_type NULLS FIRST) AS BIGINT) AS phone_id FROM (SELECT DISTINCT phone_type FROM init)),
route AS (SELECT route_category, CAST(row_number() OVER (ORDER BY route_category NULLS FIRST) AS BIGINT) AS route_id FROM (SELECT DISTINCT route_category FROM init)),
address AS (SELECT address_class, CAST(row_number() OVER (ORDER BY address_class NULLS FIRST) AS BIGINT) AS address_id FROM (SELECT DISTINCT address_class FROM init)),
ping AS (SELECT ping_result, ping_ts, CAST(row_number() OVER (ORDER BY ping_result NULLS FIRST, ping_ts NULLS FIRST) AS BIGINT) AS ping_id FROM (SELECT DISTINCT ping_result, ping_ts FROM init))
SELECT i.hash_key, i.entity_id, i.status, i.valid_from, i.valid_to, a.address_id, p.phone_id, r.route_id, g.ping_id,
       i.is_marketable, i.is_existing_customer, i.is_blacklisted, i.is_public,
       CAST(strftime(i.valid_from, '%Y%m%d') AS INTEGER) AS valid_from_id,
       CAST(strftime(i.valid_to, '%Y%m%d') AS INTEGER) AS valid_to_id
FROM init i
LEFT JOIN address a ON i.address_class IS NOT DISTINCT FROM a.address_class
LEFT JOIN phone p ON i.phone_type IS NOT DISTINCT FROM p.phone_type
LEFT JOIN route r ON i.route_category IS NOT DISTINCT FROM r.route_category
LEFT JOIN ping g ON i.ping_result IS NOT DISTINCT FROM g.ping_result AND i.ping_ts IS NOT DISTINCT FROM g.ping_ts
