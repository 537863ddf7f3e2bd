WITH positions AS (
    SELECT company_id, home_currency AS base, currency AS quote, sum(amount)::DOUBLE AS amount
    FROM bookings
    WHERE booked_on <= DATE '2025-03-31' AND (settled_on IS NULL OR settled_on > DATE '2025-03-31')
        AND amount IS NOT NULL AND home_currency <> currency
    GROUP BY ALL
),
judged_rates AS (
    SELECT *, 2 * len(list_filter(near, lambda other: other / rate NOT BETWEEN 1 / 1.2 AND 1.2))
        > len(near) - 1 AS is_spike
    FROM (
        SELECT *, list(rate) OVER (
            PARTITION BY base, quote ORDER BY date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
        ) AS near
        FROM analysis
        WHERE date <= DATE '2025-03-31'
    )
),
moves AS (
    SELECT *,
        arg_max(rate, date) FILTER (NOT is_spike) OVER (PARTITION BY base, quote) AS closing_rate,
        CASE WHEN is_spike OR lag(is_spike) OVER pair THEN 'spike'
            WHEN date - lag(date) OVER pair > 5 THEN 'gap' ELSE 'market' END AS move
    FROM judged_rates
    WINDOW pair AS (PARTITION BY base, quote ORDER BY date)
),
losses AS (
    SELECT company_id, base, date,
        sum(amount / closing_rate * (1 - previous_rate / rate)) FILTER (move = 'market') AS loss,
        count(*) FILTER (move = 'spike') AS spikes, count(*) FILTER (move = 'gap') AS gaps
    FROM positions
    JOIN moves USING (base, quote)
    WHERE previous_rate IS NOT NULL AND closing_rate IS NOT NULL AND date > DATE '2024-03-31'
    GROUP BY ALL
),
tails AS (
    SELECT company_id, base AS home_currency, count(loss) AS scenarios,
        CASE WHEN count(loss) >= 20
            THEN list(loss ORDER BY loss DESC NULLS LAST)[:(count(loss) + 19) // 20] END AS tail,
        sum(spikes)::BIGINT AS spike_moves, sum(gaps)::BIGINT AS gap_moves
    FROM losses
    GROUP BY company_id, base
)
SELECT company_id, home_currency, scenarios, list_min(tail) AS value_at_risk,
    list_avg(tail) AS expected_shortfall, spike_moves, gap_moves
FROM tails
