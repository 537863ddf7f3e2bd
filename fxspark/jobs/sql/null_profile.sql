SELECT 'history' AS feed, count(*) - count(base) AS base, count(*) - count(date) AS date,
    count(*) - count(quote) AS quote, count(*) - count(rate) AS rate
FROM typed
UNION ALL
SELECT 'latest', count(*) - count(base), count(*) - count(date),
    count(*) - count(quote), count(*) - count(rate)
FROM typed_latest
