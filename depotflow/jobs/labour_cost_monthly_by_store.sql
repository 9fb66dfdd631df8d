-- Labour minutes and pay per pay-term store and month.
WITH emp AS (SELECT * FROM employee WHERE rtrim(ks_gubun) = '01' AND trim(ks_edate) = ''),
pay AS (SELECT * FROM pay_terms WHERE rtrim(inout_gubun) <> '2'),
j AS (
  SELECT s.work_sawon, s.work_date, p.inout_chain_no, p.inout_type, CAST(p.inout_pay * 100 AS HUGEINT) AS cents,
    CASE WHEN regexp_full_match(trim(s.total_time), '[+-]?[0-9]{1,30}') THEN CAST(trim(s.total_time) AS HUGEINT) END AS minutes
  FROM shift s
  JOIN emp e ON rtrim(e.ks_sabun) = rtrim(s.work_sawon)
  JOIN pay p ON rtrim(e.ks_name) = p.inout_sw_nm OR rtrim(e.ks_name) = p.inout_sw_nm || '(A/R)'
  WHERE trim(s.total_time) <> '' AND s.work_date > '20240801'
),
priced AS (
  SELECT *, CASE WHEN trim(inout_type) = '1' THEN 12540 ELSE 60 END AS pay_div FROM j
),
paid AS (
  SELECT *, CAST(sign(cents * minutes) * ((2 * abs(cents * minutes) * 100 + pay_div) // (2 * pay_div)) AS DECIMAL(38,0)) / 10000 AS daily_pay
  FROM priced
)
SELECT rtrim(inout_chain_no) AS inout_chain_no, substr(work_date, 1, 6) AS ym,
  COUNT(*) AS shift_rows,
  CAST(SUM(minutes) AS DECIMAL(18,0)) AS minutes,
  CAST(COALESCE(SUM(daily_pay), 0) AS DECIMAL(18,4)) AS pay,
  COUNT(DISTINCT rtrim(work_sawon)) AS employees
FROM paid GROUP BY 1, 2
