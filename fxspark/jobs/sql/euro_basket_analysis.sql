WITH basket AS (
    SELECT base, date, quote, rate
    FROM valid_observations
    WHERE kind = 'history' AND base = 'EUR' AND date >= DATE '2025-01-01'
        AND quote IN ('USD', 'GBP', 'CHF', 'JPY', 'CAD', 'AUD')
    QUALIFY row_number() OVER (PARTITION BY quote, date ORDER BY response_id DESC, ordinal DESC) = 1
),
analysed_basket AS (
    SELECT *,
        round(((rate - previous_rate) / previous_rate * 100)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
            AS daily_change_pct,
        round(((rate - rate_7_days_ago) / rate_7_days_ago * 100)
            ::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
            AS change_7d_pct
    FROM (
        SELECT *, lag(rate) OVER pair AS previous_rate, lag(rate, 7) OVER pair AS rate_7_days_ago
        FROM basket
        WINDOW pair AS (PARTITION BY base, quote ORDER BY date)
    )
)
SELECT base, date, quote, rate, TIMESTAMPTZ '2025-06-01 08:00:00+00' AS extracted_at,
    previous_rate, daily_change_pct, rate_7_days_ago, change_7d_pct
FROM analysed_basket
