WITH alerts AS (
    SELECT rule_id, date, recipient, base, quote, rate, daily_change_pct
    FROM alert_rules
    JOIN analysis USING (base, quote)
    WHERE isfinite(threshold_pct) AND threshold_pct > 0
        AND date BETWEEN coalesce(active_from, date) AND coalesce(active_to, date)
        AND (
            direction IN ('up', 'both') AND daily_change_pct >= threshold_pct
            OR direction IN ('down', 'both') AND daily_change_pct <= -threshold_pct
        )
)
SELECT recipient, date, count(*) OVER message AS alerts,
    count(DISTINCT (base, quote)) OVER message AS pairs, base, quote, daily_change_pct
FROM alerts
WINDOW message AS (PARTITION BY recipient, date)
QUALIFY row_number() OVER (message ORDER BY abs(daily_change_pct) DESC, base, quote) = 1
