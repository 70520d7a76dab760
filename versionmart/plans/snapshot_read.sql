-- Each run's snapshot: on-time rows of manifest runs, exact repeats once.
WITH runs AS (SELECT DISTINCT run_id, run_ts FROM load_run),
snap AS (
  SELECT DISTINCT s.run_id, s.entity_id, s.email, s.status, s.route_category, s.phone_type, s.ping_result,
         s.ping_ts, s.is_marketable, s.is_existing_customer, s.is_blacklisted, s.address_class, s.is_public
  FROM contact_snapshot s JOIN runs r ON s.run_id = r.run_id
  WHERE s.delivered_at <= r.run_ts
)
SELECT * FROM snap
