-- Hourly rate and pay per shift since August, as in the labour table, without
-- the department-to-store mapping (chain_name and chain_no).
SELECT * EXCLUDE (chain_name, chain_no) FROM (
WITH emp AS (
  SELECT * FROM employee WHERE rtrim(ks_gubun) = '01' AND trim(ks_edate) = ''
),
pay AS (SELECT * FROM pay_terms WHERE rtrim(inout_gubun) <> '2'),
j AS (
  SELECT s.*, e.ks_name, e.ks_busor, p.inout_pay AS pay, p.inout_indate, p.inout_chain_no, p.inout_sw_jikchak, p.inout_type,
    CASE WHEN regexp_full_match(trim(s.total_time), '[+-]?[0-9]{1,30}') THEN CAST(trim(s.total_time) AS HUGEINT) END AS minutes
  FROM shift s
  JOIN emp e ON rtrim(e.ks_sabun) = rtrim(s.work_sawon)
  JOIN pay p ON rtrim(e.ks_name) = p.inout_sw_nm OR rtrim(e.ks_name) = p.inout_sw_nm || '(A/R)'
  WHERE trim(s.total_time) <> '' AND s.work_date > '20240801'
),
scaled AS (
  SELECT *, CAST(pay * 100 AS HUGEINT) AS cents,
    CASE WHEN trim(inout_type) = '1' THEN 209 ELSE 1 END AS rate_div,
    CASE WHEN trim(inout_type) = '1' THEN 12540 ELSE 60 END AS pay_div
  FROM j
)
SELECT work_sawon, work_date, work_fwork, work_twork, hue_time_n, total_time, holiday,
  repair(ks_name) AS ks_name, ks_busor,
  CAST(CAST(sign(cents) * ((2 * abs(cents) * 100 + rate_div) // (2 * rate_div)) AS DECIMAL(38,0)) / 10000 AS DECIMAL(18,4)) AS inout_pay,
  inout_indate, inout_chain_no, repair(inout_sw_jikchak) AS inout_sw_jikchak, inout_type,
  CAST(CAST(sign(cents * minutes) * ((2 * abs(cents * minutes) * 100 + pay_div) // (2 * pay_div)) AS DECIMAL(38,0)) / 10000 AS DECIMAL(18,4)) AS daily_pay,
  CASE WHEN rtrim(ks_busor) IN ('D0', 'D1', 'D2', 'D3', 'D4') THEN 'Store ' || substr(rtrim(ks_busor), 2, 1) END AS chain_name,
  CASE WHEN rtrim(ks_busor) IN ('D0', 'D1', 'D2', 'D3', 'D4') THEN '000000' || substr(rtrim(ks_busor), 2, 1) END AS chain_no
FROM scaled
)
