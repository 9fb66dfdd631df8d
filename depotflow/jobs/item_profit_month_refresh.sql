-- Item profit of November 2024 alone.
-- Stated month by month as text ranges, each side padded with zeros.
WITH months AS (
  SELECT strftime(d, '%Y%m') AS ym, strftime(d, '%Y%m%d') AS first_key, strftime(last_day(d), '%Y%m%d') AS last_key
  FROM range(DATE '2024-11-01', DATE '2024-12-01', INTERVAL 1 MONTH) r(d)
),
franchise AS (SELECT rtrim(chain_no) AS store FROM store_account WHERE rtrim(chain_type) IN ('3', '4', '9')),
legs AS (
  SELECT m.ym, rtrim(l.item_no) AS item_no,
         l.out_qty AS dq, l.sub_amt AS da, l.p_cost AS dc,
         CAST(0 AS DECIMAL(18,3)) AS rq, CAST(0 AS DECIMAL(18,2)) AS ra, CAST(0 AS DECIMAL(18,2)) AS rc
  FROM delivery_line l JOIN months m ON l.out_date BETWEEN m.first_key AND m.last_key
  WHERE rtrim(l.out_gubun) = '1' AND rtrim(l.item_type) = '1' AND rtrim(l.customer) IN (SELECT store FROM franchise)
  UNION ALL
  SELECT m.ym, rtrim(r.item_no), 0, 0, 0, r.ret_qty, r.sub_amt, r.p_cost
  FROM return_line r JOIN months m ON r.ret_date BETWEEN m.first_key AND m.last_key
  WHERE rtrim(r.ret_no) <> '' AND rtrim(r.item_type) = '1' AND rtrim(r.chain) IN (SELECT store FROM franchise)
),
sums AS (
  SELECT ym, item_no,
    CAST(SUM(dq) - SUM(rq) AS DECIMAL(18,3)) AS o_qty,
    CAST(SUM(da) - SUM(ra) AS DECIMAL(18,2)) AS o_amt,
    CAST(SUM(dc) - SUM(rc) AS DECIMAL(18,2)) AS p_amt
  FROM legs WHERE item_no <> '' GROUP BY ym, item_no
),
scaled AS (
  SELECT *, CAST(o_amt * 100 AS HUGEINT) AS a, CAST(p_amt * 100 AS HUGEINT) AS c, CAST(o_qty * 1000 AS HUGEINT) AS b
  FROM sums
),
measured AS (
  SELECT ym, item_no, o_qty, o_amt, p_amt,
    CAST(o_amt - p_amt AS DECIMAL(18,2)) AS s_profit,
    CASE WHEN o_amt = 0 THEN CAST(1 AS DECIMAL(18,2)) ELSE o_amt END AS adj_o_amt,
    CASE WHEN b = 0 THEN CAST(0 AS DECIMAL(18,4))
         ELSE CAST(CAST(sign(a) * sign(b) * ((2 * abs(a) * 100000 + abs(b)) // (2 * abs(b))) AS DECIMAL(38,0)) / 10000 AS DECIMAL(18,4)) END AS sales_unit_price,
    CASE WHEN b = 0 THEN CAST(0 AS DECIMAL(18,4))
         ELSE CAST(CAST(sign(c) * sign(b) * ((2 * abs(c) * 100000 + abs(b)) // (2 * abs(b))) AS DECIMAL(38,0)) / 10000 AS DECIMAL(18,4)) END AS unit_cost_price
  FROM scaled
)
SELECT m.item_no, repair(i.full_name) AS full_name, repair(i.unit) AS unit, repair(i.standard) AS standard,
  COALESCE(o_qty, 0)::DECIMAL(18,3) AS o_qty, COALESCE(o_amt, 0)::DECIMAL(18,2) AS o_amt,
  COALESCE(p_amt, 0)::DECIMAL(18,2) AS p_amt, COALESCE(s_profit, 0)::DECIMAL(18,2) AS s_profit,
  COALESCE(adj_o_amt, 0)::DECIMAL(18,2) AS adj_o_amt,
  CASE WHEN COALESCE(rtrim(i.commodity_type), '') = '' THEN '0' ELSE rtrim(i.commodity_type) END AS commodity_type,
  COALESCE(sales_unit_price, 0)::DECIMAL(18,4) AS sales_unit_price,
  COALESCE(unit_cost_price, 0)::DECIMAL(18,4) AS unit_cost_price,
  m.ym
FROM measured m LEFT JOIN item_master i ON rtrim(i.item_no) = m.item_no
