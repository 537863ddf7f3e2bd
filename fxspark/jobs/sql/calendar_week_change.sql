SELECT c.base, c.quote, c.date, c.rate, w.date AS week_ago_date, w.rate AS week_ago_rate,
    round(((c.rate - w.rate) / w.rate * 100)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
        AS change_week_pct
FROM clean AS c
ASOF LEFT JOIN clean AS w ON c.base = w.base AND c.quote = w.quote AND c.date - 7 >= w.date
