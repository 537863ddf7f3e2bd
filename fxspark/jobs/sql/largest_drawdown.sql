WITH falls AS (
    SELECT *, max(rate) OVER (PARTITION BY base, quote ORDER BY date) AS peak,
        (rate - peak) / peak * 100 AS drawdown_pct
    FROM clean
),
worst AS (
    SELECT base, quote, drawdown_pct, peak, CASE WHEN drawdown_pct < 0 THEN date END AS trough_date
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY base, quote ORDER BY drawdown_pct, date) = 1
)
SELECT base, quote, drawdown_pct,
    min(date) FILTER (rate = peak AND date < trough_date) AS peak_date,
    trough_date, min(date) FILTER (rate >= peak AND date > trough_date) AS recovery_date
FROM worst
JOIN clean USING (base, quote)
GROUP BY ALL
