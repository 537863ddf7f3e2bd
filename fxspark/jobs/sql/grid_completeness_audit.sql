SELECT base, count(DISTINCT date) AS dates, count(DISTINCT quote) AS currencies,
    dates * currencies AS expected_rows, count(*) AS actual_rows, expected_rows = actual_rows AS ok
FROM clean
GROUP BY base
