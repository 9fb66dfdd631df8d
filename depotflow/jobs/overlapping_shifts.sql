-- Employees booked for overlapping shifts on the same day (pairwise, for checking).
WITH d AS (SELECT DISTINCT * FROM shift),
s AS (
  SELECT rtrim(work_sawon) AS work_sawon, work_date,
    CAST(substr(work_fwork, 1, 2) AS INTEGER) * 60 + CAST(substr(work_fwork, 3, 2) AS INTEGER) AS f,
    CAST(substr(work_twork, 1, 2) AS INTEGER) * 60 + CAST(substr(work_twork, 3, 2) AS INTEGER) AS t,
    ROW_NUMBER() OVER () AS rid
  FROM d
  WHERE regexp_full_match(work_fwork, '([01][0-9]|2[0-3])[0-5][0-9]')
    AND regexp_full_match(work_twork, '([01][0-9]|2[0-3])[0-5][0-9]')
),
pairs AS (
  SELECT a.work_sawon, a.work_date, COUNT(*) AS overlap_pairs
  FROM s a JOIN s b ON a.work_sawon = b.work_sawon AND a.work_date IS NOT DISTINCT FROM b.work_date AND a.rid < b.rid
  WHERE greatest(a.f, b.f) < least(a.t, b.t)
  GROUP BY 1, 2
)
SELECT p.work_sawon, p.work_date,
  (SELECT COUNT(*) FROM s WHERE s.work_sawon = p.work_sawon AND s.work_date IS NOT DISTINCT FROM p.work_date) AS shifts,
  p.overlap_pairs
FROM pairs p
