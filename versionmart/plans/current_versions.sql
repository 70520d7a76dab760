-- Open stored versions, exact repeats once.
SELECT DISTINCT * FROM contact_history WHERE valid_to IS NULL
