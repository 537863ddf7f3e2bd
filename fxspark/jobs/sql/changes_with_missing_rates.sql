WITH last_sent AS (
    SELECT base, date, quote, rate
    FROM typed
    WHERE base IS NOT NULL AND quote IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY base, quote, date ORDER BY ingest_seq DESC) = 1
),
lagged AS (
    SELECT *, lag(rate) OVER pair AS previous_rate, lag(rate, 7) OVER pair AS rate_7_days_ago
    FROM last_sent
    WINDOW pair AS (PARTITION BY base, quote ORDER BY date)
)
SELECT base, date, quote, rate, previous_rate,
    CASE WHEN isfinite(rate) AND isfinite(previous_rate) AND previous_rate <> 0 THEN
        round(((rate - previous_rate) / previous_rate * 100)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
    END AS daily_change_pct,
    rate_7_days_ago,
    CASE WHEN isfinite(rate) AND isfinite(rate_7_days_ago) AND rate_7_days_ago <> 0 THEN
        round(((rate - rate_7_days_ago) / rate_7_days_ago * 100)
            ::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
    END AS change_7d_pct
FROM lagged
