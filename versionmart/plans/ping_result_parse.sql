-- Each distinct raw ping_result, the number it denotes and its delivered rows.
SELECT ping_result, CASE WHEN regexp_full_match(regexp_replace(ping_result, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(ping_result, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ping_value, CAST(count(*) AS BIGINT) AS row_count
FROM contact_snapshot GROUP BY ping_result
