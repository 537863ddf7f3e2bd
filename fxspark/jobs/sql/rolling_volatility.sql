SELECT base, quote, date, rate,
    CASE WHEN count(rate) OVER recent = 20 THEN avg(rate) OVER recent END AS moving_average,
    CASE WHEN count(daily_change_pct) OVER recent = 20
        THEN stddev_samp(daily_change_pct) OVER recent
    END AS volatility_pct
FROM analysis
WINDOW recent AS (PARTITION BY base, quote ORDER BY date ROWS 19 PRECEDING)
