-- Newest valid_from per key with its distinct and open version counts.
SELECT entity_id, max(valid_from) AS latest_valid_from, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(*) FILTER (WHERE valid_to IS NULL) AS BIGINT) AS open_versions
FROM (SELECT DISTINCT * FROM contact_history) GROUP BY entity_id
