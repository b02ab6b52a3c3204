-- uses: stream_ingest_validated, vessel_registry
SELECT topic, "partition", "offset", mmsi, base_date_time, longitude, latitude, sog, cog,
    reports IS NOT NULL AS known, vessel_name, coalesce(vessel_class, 'unknown') AS vessel_class
FROM stream_ingest_validated LEFT JOIN vessel_registry USING (mmsi)
