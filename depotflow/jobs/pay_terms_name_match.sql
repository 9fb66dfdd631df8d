-- Active pay-term records each current employee matches by name.
WITH emp AS (
  SELECT ks_sabun, ks_name FROM employee
  WHERE rtrim(ks_gubun) = '01' AND trim(ks_edate) = ''
),
pay AS (SELECT inout_sw_nm FROM pay_terms WHERE rtrim(inout_gubun) <> '2'),
counted AS (
  SELECT e.ks_sabun, e.ks_name,
    (SELECT COUNT(*) FROM pay p
      WHERE rtrim(e.ks_name) = p.inout_sw_nm OR rtrim(e.ks_name) = p.inout_sw_nm || '(A/R)') AS matches
  FROM emp e
)
SELECT ks_sabun, ks_name, matches,
  CASE WHEN matches = 0 THEN 'none' WHEN matches = 1 THEN 'one' ELSE 'several' END AS match_kind
FROM counted
