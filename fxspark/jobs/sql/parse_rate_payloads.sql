SELECT response_id, ordinal, base, date, quote, rate, NULL::VARCHAR AS error FROM observations
UNION ALL
SELECT response_id, 0, NULL, NULL, NULL, NULL,
    CASE WHEN status_code = 200 THEN 'body' ELSE 'status' END
FROM responses
WHERE NOT usable
