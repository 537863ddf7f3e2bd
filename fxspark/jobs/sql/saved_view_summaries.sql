SELECT view_id, quote, count(*) AS records, avg(rate) AS average_rate,
    min(rate) AS minimum_rate, max(rate) AS maximum_rate,
    arg_min(rate, date) AS first_rate, arg_max(rate, date) AS last_rate
FROM saved_views
JOIN clean USING (base)
WHERE (coalesce(len(quotes), 0) = 0 OR list_contains(quotes, quote))
    AND date BETWEEN coalesce(start_date, date) AND coalesce(end_date, date)
GROUP BY ALL
