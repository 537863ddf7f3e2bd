WITH recent AS (
    SELECT *, date - max(date) OVER (PARTITION BY base, quote) AS day
    FROM clean
    QUALIFY row_number() OVER (PARTITION BY base, quote ORDER BY date DESC) <= 30
),
trends AS (
    SELECT base, quote, max(date) AS last_date, regr_slope(ln(rate), day) AS slope,
        regr_intercept(ln(rate), day) AS intercept, unnest(range(1, 8))::INTEGER AS days_ahead
    FROM recent
    GROUP BY base, quote
    HAVING count(*) >= 8
)
SELECT base, quote, days_ahead, last_date + days_ahead AS forecast_date,
    exp(intercept + slope * days_ahead) AS forecast_rate
FROM trends
