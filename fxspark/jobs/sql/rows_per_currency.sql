SELECT quote, count(*) AS count FROM clean GROUP BY quote
