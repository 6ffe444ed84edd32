-- uses: placed_reports
WITH ranked AS (
    SELECT
        date_trunc('month', date)::DATE AS month,
        (received_at::DATE - date)::INTEGER AS delay_days,
        cume_dist() OVER (PARTITION BY month ORDER BY delay_days) AS arrived
    FROM placed_reports
)
SELECT month, delay_days, count(*) AS reports, 100 * max(arrived) AS arrived_pct
FROM ranked
GROUP BY ALL
