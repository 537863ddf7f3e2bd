SELECT date, base, quote, rate, daily_change_pct, change_7d_pct
FROM analysis
WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
    AND quote IN ('USD', 'GBP', 'CHF', 'JPY', 'CAD', 'AUD')
