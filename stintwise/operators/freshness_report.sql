-- Daily telemetry completeness against 45,000 rows and data age at 2026-01-01.
WITH d AS (
    SELECT CAST(sample_ts AS DATE) AS day, count(*) AS rows, max(received_at) AS last
    FROM car_samples GROUP BY 1
)
SELECT day, rows, 100.0 * rows / 45000 AS completeness_pct,
    CASE WHEN 100.0 * rows / 45000 < 90 THEN 'critical' WHEN 100.0 * rows / 45000 < 95 THEN 'warning'
        ELSE 'ok' END AS grade,
    (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(last)) / 3.6e9 AS age_hours,
    CASE WHEN (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(last)) / 3.6e9 > 120 THEN 'critical'
        WHEN (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(last)) / 3.6e9 > 48 THEN 'warning'
        ELSE 'ok' END AS age_grade
FROM d
