SELECT base, quote, date, rate, daily_change_pct,
    (daily_change_pct - avg(daily_change_pct) OVER baseline)
        / stddev_samp(daily_change_pct) OVER baseline AS z_score
FROM analysis
WINDOW baseline AS (
    PARTITION BY base, quote ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
QUALIFY count(daily_change_pct) OVER baseline = 20
    AND min(daily_change_pct) OVER baseline < max(daily_change_pct) OVER baseline
    AND abs(z_score) > 4
