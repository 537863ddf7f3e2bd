SELECT base, quote, s.date, s.rate AS snapshot_rate, h.rate AS history_rate,
    CASE
        WHEN s.rate = h.rate THEN 'match'
        WHEN s.rate <> h.rate THEN 'differs'
        WHEN history_end < s.date THEN 'ahead'
        ELSE 'missing'
    END AS status
FROM snapshot AS s
LEFT JOIN clean AS h USING (base, quote, date)
LEFT JOIN (SELECT base, quote, date AS history_end FROM latest) USING (base, quote)
