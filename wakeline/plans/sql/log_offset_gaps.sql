SELECT topic, partition_no AS "partition", offset_no + 1 AS first_missing,
    lead(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) - 1 AS last_missing,
    last_missing - offset_no AS missing
FROM event_log
QUALIFY missing > 0
