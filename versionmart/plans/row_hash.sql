-- SHA-256 of the twelve tracked values as text joined by the separator.
WITH runs AS (SELECT DISTINCT run_id, run_ts FROM load_run),
snap AS (
  SELECT DISTINCT s.run_id, s.entity_id, s.email, s.status, s.route_category, s.phone_type, s.ping_result,
         s.ping_ts, s.is_marketable, s.is_existing_customer, s.is_blacklisted, s.address_class, s.is_public
  FROM contact_snapshot s JOIN runs r ON s.run_id = r.run_id
  WHERE s.delivered_at <= r.run_ts
)
SELECT run_id, entity_id, sha256(concat_ws('|DM_NULL_SEPERATOR|', coalesce(CAST(entity_id AS VARCHAR), 'NULL'), coalesce(email, 'NULL'), coalesce(status, 'NULL'), coalesce(route_category, 'NULL'), coalesce(phone_type, 'NULL'), coalesce(ping_result, 'NULL'), coalesce(CASE WHEN strftime(ping_ts, '%f') = '000000' THEN strftime(ping_ts, '%Y-%m-%d %H:%M:%S') ELSE strftime(ping_ts, '%Y-%m-%d %H:%M:%S.%f') END, 'NULL'), coalesce(CAST(is_marketable AS VARCHAR), 'NULL'), coalesce(CAST(is_existing_customer AS VARCHAR), 'NULL'), coalesce(CAST(is_blacklisted AS VARCHAR), 'NULL'), coalesce(address_class, 'NULL'), coalesce(CAST(is_public AS VARCHAR), 'NULL'))) AS hash_key FROM snap
