-- Open versions whose key has a row with a later valid_from.
WITH h AS (SELECT DISTINCT * FROM contact_history),
latest AS (SELECT entity_id, max(valid_from) AS latest_valid_from FROM h GROUP BY entity_id)
SELECT h.entity_id, h.valid_from, h.hash_key, l.latest_valid_from
FROM h JOIN latest l ON h.entity_id = l.entity_id
WHERE h.valid_to IS NULL AND h.valid_from < l.latest_valid_from
