SELECT base, quote, count(*) AS row_count, max(count(*)) OVER (PARTITION BY base) AS expected_rows,
    row_count = expected_rows AS ok
FROM clean
GROUP BY base, quote
