-- Shifts in scope that earn no pay row, with the first reason that applies.
WITH s AS (
  SELECT * FROM shift WHERE trim(total_time) <> '' AND work_date > '20240801'
),
pay AS (SELECT inout_sw_nm FROM pay_terms WHERE rtrim(inout_gubun) <> '2')
SELECT s.work_sawon, s.work_date, s.work_fwork, s.work_twork, s.total_time,
  CASE WHEN e.ks_sabun IS NULL THEN 'no_employee'
       WHEN NOT COALESCE(rtrim(e.ks_gubun) = '01' AND trim(e.ks_edate) = '', false) THEN 'not_current'
       WHEN NOT EXISTS (SELECT 1 FROM pay p WHERE rtrim(e.ks_name) = p.inout_sw_nm OR rtrim(e.ks_name) = p.inout_sw_nm || '(A/R)') THEN 'no_pay_terms'
  END AS reason
FROM s LEFT JOIN employee e ON rtrim(e.ks_sabun) = rtrim(s.work_sawon)
WHERE reason IS NOT NULL
