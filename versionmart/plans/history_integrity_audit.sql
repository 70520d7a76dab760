-- Per stored key and broken rule, the stored rows taking part, repeats counted as stored.
WITH stored AS (
  SELECT entity_id, hash_key, valid_from, any_value(valid_to) AS valid_to, count(*) AS copies
  FROM contact_history GROUP BY entity_id, hash_key, valid_from
),
starts AS (SELECT *, count(*) OVER (PARTITION BY entity_id, valid_from) AS k FROM stored),
sane AS (SELECT * FROM stored WHERE valid_to IS NULL OR valid_to >= valid_from),
issues AS (
  SELECT entity_id, 'repeated_row' AS issue, sum(copies) AS n FROM stored WHERE copies > 1 GROUP BY entity_id
  UNION ALL
  SELECT entity_id, 'multiple_open', sum(copies) FROM stored WHERE valid_to IS NULL GROUP BY entity_id HAVING count(*) > 1
  UNION ALL
  SELECT entity_id, 'same_start', sum(copies) FROM starts WHERE k > 1 GROUP BY entity_id
  UNION ALL
  SELECT entity_id, 'inverted', sum(copies) FROM stored WHERE valid_to < valid_from GROUP BY entity_id
  UNION ALL
  SELECT a.entity_id, 'overlap', sum(a.copies) FROM sane a
  WHERE EXISTS (
    SELECT 1 FROM sane b
    WHERE b.entity_id = a.entity_id
      AND NOT (b.hash_key = a.hash_key AND b.valid_from = a.valid_from)
      AND a.valid_from <= coalesce(b.valid_to, TIMESTAMP '9999-12-31')
      AND b.valid_from <= coalesce(a.valid_to, TIMESTAMP '9999-12-31')
  )
  GROUP BY a.entity_id
)
SELECT entity_id, issue, CAST(n AS BIGINT) AS rows_involved FROM issues
