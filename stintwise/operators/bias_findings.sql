-- Absent, under-represented and mostly-missing slices (slice statistics bound as "slices").
SELECT dimension, slice, 'absent' AS finding, share AS value FROM slices WHERE lap_count = 0
UNION ALL
SELECT dimension, slice, 'under_represented', share FROM slices WHERE lap_count > 0 AND share < 5.0
UNION ALL
SELECT dimension, slice, 'high_missing', null_pct FROM slices WHERE null_pct > 20.0
