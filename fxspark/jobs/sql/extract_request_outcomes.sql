WITH attempts AS (
    SELECT *, min(response_id) FILTER (usable) OVER (PARTITION BY request_id) AS answer_id
    FROM responses
),
tried AS (
    SELECT request_id, answer_id, count(*) AS attempts, min(response_id) AS first_id,
        arg_max_null(status_code, response_id) AS last_status,
        max(len(items)) FILTER (usable) AS records
    FROM attempts
    WHERE answer_id IS NULL OR response_id <= answer_id
    GROUP BY ALL
),
judged_requests AS (
    SELECT t.*, r.kind, r.base, (
        SELECT count(DISTINCT wanted) FROM (SELECT unnest(r.quotes) AS wanted)
        WHERE wanted NOT IN (
            SELECT o.quote FROM valid_observations AS o
            WHERE o.response_id = t.answer_id AND o.base = r.base
                AND o.date >= coalesce(r.from_date, o.date)
        )
    ) AS missing_quotes
    FROM tried AS t JOIN api_responses AS r ON r.response_id = t.first_id
)
SELECT request_id, kind, base, attempts, last_status AS status_code, records::BIGINT AS records,
    missing_quotes,
    if(answer_id IS NULL, 'failed', if(missing_quotes > 0, 'incomplete', 'ok'))
        AS outcome
FROM judged_requests
