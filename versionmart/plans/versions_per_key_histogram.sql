-- Keys by their number of distinct stored versions.
SELECT versions, CAST(count(*) AS BIGINT) AS key_count FROM (
  SELECT entity_id, CAST(count(*) AS BIGINT) AS versions FROM (SELECT DISTINCT * FROM contact_history) GROUP BY entity_id
) GROUP BY versions
