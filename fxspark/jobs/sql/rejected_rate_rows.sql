SELECT DISTINCT ingest_seq, base, date_text AS date, quote, rate,
    CASE
        WHEN base IS NULL OR quote IS NULL THEN 'missing_code'
        WHEN date_text IS NULL THEN 'missing_date'
        WHEN judged.date IS NULL THEN 'bad_date'
        WHEN rate IS NULL THEN 'missing_rate'
        WHEN NOT isfinite(rate) THEN 'non_finite_rate'
        ELSE 'non_positive_rate'
    END AS reason
FROM judged
WHERE NOT is_valid
