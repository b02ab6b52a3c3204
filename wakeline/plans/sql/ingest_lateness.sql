-- uses: decoded_records
WITH delays AS (
    SELECT *, (epoch_us(logged_at) - epoch_us(base_date_time)) / 1e6 AS delay,
        base_date_time < max(base_date_time) OVER (
            PARTITION BY mmsi ORDER BY epoch_us(logged_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS overtaken
    FROM decoded_records
    WHERE reason IS NULL
)
SELECT topic, "partition", date_trunc('hour', logged_at) AS hour_start, count(*) AS records,
    count(*) FILTER (delay > 600) AS late_records, count(*) FILTER (delay < 0) AS early_records,
    count(*) FILTER (overtaken) AS out_of_order, quantile_cont(delay, 0.5) AS median_delay,
    quantile_cont(delay, 0.95) AS p95_delay, max(delay) AS max_delay
FROM delays
GROUP BY ALL
