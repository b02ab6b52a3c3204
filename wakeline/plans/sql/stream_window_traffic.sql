-- uses: stream_live_fixes
SELECT time_bucket(INTERVAL 15 MINUTE, fix_time) - to_minutes(back) AS window_start,
    floor(longitude)::INT AS cell_x, floor(latitude)::INT AS cell_y,
    count(*) AS fixes, count(DISTINCT mmsi) AS vessels, avg(sog) AS mean_sog
FROM stream_live_fixes, unnest([0, 15, 30, 45]) steps(back)
GROUP BY ALL
