WITH retracted AS (
    SELECT ingest_seq FROM rate_reviews
    WHERE is_error IS NOT NULL
    GROUP BY ALL
    HAVING arg_max(is_error, review_id)
),
standing AS (
    SELECT base, quote, date, arg_max(rate, ingest_seq) AS rate
    FROM valid ANTI JOIN retracted USING (ingest_seq)
    GROUP BY ALL
),
corrected AS (
    SELECT base, quote, date, rate,
        round(((rate - lag(rate) OVER pair) / lag(rate) OVER pair * 100)
            ::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS daily_change_pct,
        round(((rate - lag(rate, 7) OVER pair) / lag(rate, 7) OVER pair * 100)
            ::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS change_7d_pct
    FROM standing
    WINDOW pair AS (PARTITION BY base, quote ORDER BY date)
)
SELECT base, quote, date, c.rate, c.daily_change_pct, c.change_7d_pct,
    CASE WHEN c.rate IS NULL THEN 'deleted' ELSE 'updated' END AS outcome
FROM analysis AS a
LEFT JOIN corrected AS c USING (base, quote, date)
WHERE a.rate IS DISTINCT FROM c.rate
    OR a.daily_change_pct IS DISTINCT FROM c.daily_change_pct
    OR a.change_7d_pct IS DISTINCT FROM c.change_7d_pct
