-- Context columns of the training laps (training base bound as "tf", with tire_age_laps and pit_stop_flag).
WITH u AS (
    SELECT race_id, driver_id, lap_number, position - position_after AS gain FROM (
        SELECT *, lead(position, 2) OVER (PARTITION BY race_id, driver_id ORDER BY lap_number)
            AS position_after FROM tf)
    WHERE pit_stop_flag = 1
),
r AS (
    SELECT *,
        median(lap_time_ms) OVER (PARTITION BY race_id, lap_number) AS lap_med,
        median(lap_time_ms) OVER (PARTITION BY race_id) AS race_med,
        avg(gap_delta) OVER (PARTITION BY race_id, driver_id ORDER BY lap_number
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS gap_trend
    FROM tf
),
s AS (SELECT *, coalesce(CAST(lap_med > 1.2 * race_med AS INTEGER), 0) AS sc FROM r),
c AS (
    SELECT circuit_ref, sum(sc) / count(*) AS sc_prob,
        quantile_cont(lap_time_ms, 0.5) AS circuit_baseline_ms
    FROM s GROUP BY circuit_ref
)
SELECT s.race_id, s.driver_id, s.lap_number,
    CASE WHEN s.tire_age_laps <> 0 THEN s.lap_time_delta / s.tire_age_laps END AS deg_rate,
    s.gap_trend,
    CASE WHEN u.race_id IS NULL THEN NULL WHEN u.gain > 0 THEN 1 ELSE 0 END AS undercut_success,
    c.sc_prob, CAST(c.circuit_baseline_ms AS DOUBLE) AS circuit_baseline_ms,
    s.lap_time_ms - c.circuit_baseline_ms AS weather_delta_ms
FROM s LEFT JOIN c USING (circuit_ref) LEFT JOIN u USING (race_id, driver_id, lap_number)
