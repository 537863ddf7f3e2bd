SELECT request_id, ordinal, o.base, date_text AS date, quote, rate
FROM requests AS r
JOIN typed_observations AS o ON o.response_id = answer_id AND o.base = r.base
WHERE r.kind = 'history' AND list_contains(quotes, quote) AND o.date >= coalesce(from_date, o.date)
