SELECT timezone('UTC', received_at)::DATE AS received_on, base, count(*) AS total_rows,
    count(*) FILTER (NOT is_valid) AS invalid_rows, invalid_rows * 20 > total_rows AS alert
FROM judged
GROUP BY received_on, base
