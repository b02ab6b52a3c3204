-- uses: feed_publish, decoded_records
SELECT f.mmsi, event_time, count(logged_at) AS matches, min(logged_at) AS first_logged_at
FROM (SELECT DISTINCT mmsi, base_date_time::TIMESTAMP AS event_time FROM feed_publish WHERE mmsi IS NOT NULL) f
    LEFT JOIN (FROM decoded_records WHERE reason IS NULL) r
        ON r.mmsi = f.mmsi
        AND base_date_time BETWEEN event_time - INTERVAL 5 SECOND AND event_time + INTERVAL 5 SECOND
GROUP BY ALL
