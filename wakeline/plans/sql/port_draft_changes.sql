-- uses: clean_reports, port_calls
SELECT mmsi, arrival, port_id, first(metres ORDER BY report_time, metres DESC) AS draft_in,
    first(metres ORDER BY report_time DESC, metres DESC) AS draft_out,
    CASE WHEN draft_out - draft_in > 0.25 THEN 'loaded' WHEN draft_in - draft_out > 0.25 THEN 'discharged'
        ELSE 'none' END AS operation
FROM port_calls JOIN (SELECT *, try_cast(draft AS DOUBLE) AS metres FROM clean_reports) USING (mmsi)
WHERE report_time BETWEEN arrival AND departure AND isfinite(metres) AND metres > 0
GROUP BY mmsi, arrival, port_id
