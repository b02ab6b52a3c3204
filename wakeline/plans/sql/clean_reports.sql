-- The typed rows that have a vessel id and a position.
-- uses: typed_reports
SELECT * FROM typed_reports WHERE mmsi IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
