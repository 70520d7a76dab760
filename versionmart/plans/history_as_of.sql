-- Stored versions valid at 2025-01-15 12:00:00, both ends included.
SELECT DISTINCT * FROM contact_history
WHERE valid_from <= TIMESTAMP '2025-01-15 12:00:00'
  AND (valid_to IS NULL OR valid_to >= TIMESTAMP '2025-01-15 12:00:00')
