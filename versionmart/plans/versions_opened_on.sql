-- Open versions opened on the day of the latest stored valid_from.
SELECT DISTINCT * FROM contact_history
WHERE CAST(valid_from AS DATE) = (SELECT CAST(max(valid_from) AS DATE) FROM contact_history)
  AND valid_to IS NULL
