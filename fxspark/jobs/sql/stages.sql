-- The stages that the statements in this folder share. Rounding goes through decimal text,
-- which is what makes a tie such as 0.00005 round away from zero.
WITH typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
            THEN try_cast(date AS DATE) END AS date
    ), date AS date_text
    FROM rate_feed
),
typed_latest AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
            THEN try_cast(date AS DATE) END AS date
    )
    FROM latest_feed
),
judged AS (
    SELECT *, coalesce(
        base IS NOT NULL AND quote IS NOT NULL AND date IS NOT NULL AND isfinite(rate) AND rate > 0,
        false
    ) AS is_valid
    FROM typed
),
valid AS (
    SELECT ingest_seq, base, quote, date, rate, received_at FROM judged WHERE is_valid
),
clean AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY base, quote, date ORDER BY ingest_seq DESC) = 1
),
snapshot AS (
    SELECT base, quote, date, arg_max(rate, ingest_seq) AS rate
    FROM typed_latest
    WHERE base IS NOT NULL AND quote IS NOT NULL AND date IS NOT NULL
        AND isfinite(rate) AND rate > 0
    GROUP BY ALL
),
analysis AS (
    SELECT *,
        round(((rate - previous_rate) / previous_rate * 100)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
            AS daily_change_pct,
        round(((rate - rate_7_days_ago) / rate_7_days_ago * 100)
            ::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
            AS change_7d_pct
    FROM (
        SELECT *, lag(rate) OVER pair AS previous_rate, lag(rate, 7) OVER pair AS rate_7_days_ago
        FROM clean
        WINDOW pair AS (PARTITION BY base, quote ORDER BY date)
    )
),
latest AS (
    SELECT * FROM analysis
    QUALIFY row_number() OVER (PARTITION BY base, quote ORDER BY date DESC) = 1
),
responses AS (
    SELECT *, coalesce(
        status_code = 200
            AND len(items) = len(list_filter(items, lambda item: json_type(item) = 'OBJECT')),
        false
    ) AS usable
    FROM (
        SELECT *,
            CASE WHEN json_valid(body) THEN
                CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
            END AS items
        FROM api_responses
    )
),
observations AS (
    SELECT response_id, kind, ordinal::INTEGER AS ordinal,
        CASE WHEN json_type(item, '$.base') = 'VARCHAR' THEN item ->> 'base' END AS base,
        CASE WHEN json_type(item, '$.date') = 'VARCHAR' THEN item ->> 'date' END AS date,
        CASE WHEN json_type(item, '$.quote') = 'VARCHAR' THEN item ->> 'quote' END AS quote,
        CASE WHEN json_type(item, '$.rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (item ->> 'rate')::DOUBLE END AS rate
    FROM (
        SELECT response_id, kind, unnest(items) AS item, generate_subscripts(items, 1) AS ordinal
        FROM responses
        WHERE usable
    )
),
typed_observations AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
            THEN try_cast(date AS DATE) END AS date
    ), date AS date_text
    FROM observations
),
valid_observations AS (
    SELECT * FROM typed_observations
    WHERE base IS NOT NULL AND quote IS NOT NULL AND date IS NOT NULL
        AND isfinite(rate) AND rate > 0
),
requests AS (
    SELECT request_id, kind, base, quotes, from_date,
        min(response_id) FILTER (usable) OVER (PARTITION BY request_id, kind) AS answer_id
    FROM responses
    QUALIFY row_number() OVER (PARTITION BY request_id, kind ORDER BY response_id) = 1
),
bookings AS (
    SELECT p.*,
        CASE WHEN home_currency = currency AND booked_on IS NOT NULL THEN 1.0 ELSE r.rate END
            AS booking_rate,
        CASE WHEN home_currency <> currency THEN r.date END AS booking_rate_date
    FROM (SELECT DISTINCT * EXCLUDE (memo) FROM payments) AS p
    ASOF LEFT JOIN clean AS r
        ON home_currency = r.base AND currency = r.quote AND booked_on >= r.date
)
