SELECT base, quote,
    round((avg(rate))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS average_rate,
    round((min(rate))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS minimum_rate,
    round((max(rate))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS maximum_rate,
    round((avg(daily_change_pct))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
        AS average_daily_change_pct,
    round((avg(change_7d_pct))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
        AS average_7d_change_pct
FROM analysis
GROUP BY ALL
