SELECT date_value FROM date_dim WHERE CAST(date_value AS TIMESTAMP) >= TIMESTAMP '2026-02-01 00:00:05' - INTERVAL 6 MONTH AND date_value < CAST(TIMESTAMP '2026-02-01 00:00:05' AS DATE) - INTERVAL 1 DAY
