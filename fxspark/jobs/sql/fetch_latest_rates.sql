WITH wanted AS (
    SELECT request_id, base, unnest(list_distinct(quotes)) AS quote, answer_id
    FROM requests
    WHERE kind = 'latest'
)
SELECT request_id, w.base, w.quote, o.date, o.rate, answer_id IS NOT NULL AS answered
FROM wanted AS w
LEFT JOIN observations AS o ON o.response_id = answer_id AND o.base = w.base AND o.quote = w.quote
QUALIFY row_number() OVER (PARTITION BY request_id, w.quote ORDER BY ordinal DESC) = 1
