WITH RECURSIVE pegs AS (
    SELECT base, quote
    FROM analysis
    WHERE base <> quote
    GROUP BY ALL
    HAVING count(daily_change_pct) >= 20
        AND count(*) FILTER (abs(daily_change_pct) <= 0.05) * 100 >= count(daily_change_pct) * 95
),
links AS (
    SELECT base AS one, quote AS other FROM pegs UNION SELECT quote, base FROM pegs
),
reached AS (
    SELECT one AS currency, one AS code FROM links
    UNION
    SELECT currency, other FROM reached JOIN links ON code = one
)
SELECT currency, min(code) AS group_code, count(*) AS group_size FROM reached GROUP BY currency
