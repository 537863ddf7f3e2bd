SELECT status_code, count(*) AS responses, count(*) FILTER (usable) AS usable_responses,
    coalesce(sum(len(items)) FILTER (usable), 0)::BIGINT AS records, bool_and(usable) AS ok
FROM responses
GROUP BY status_code
