-- Shift rows whose minutes worked cannot be used for pay.
WITH s AS (
  SELECT work_sawon, work_date, total_time,
    CASE WHEN regexp_full_match(trim(total_time), '[+-]?[0-9]+') THEN TRY_CAST(trim(total_time) AS HUGEINT) END AS n
  FROM shift
)
SELECT work_sawon, work_date, total_time,
  CASE WHEN total_time IS NULL OR trim(total_time) = '' THEN 'blank'
       WHEN n IS NULL THEN 'not_numeric'
       WHEN n <= 0 OR n > 1440 THEN 'out_of_range' END AS reason
FROM s
WHERE reason IS NOT NULL
