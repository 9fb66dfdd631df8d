-- Daily net sales of commodity class 4 per day, item and customer, 2024, transfers counted as sales.
WITH months AS (
  SELECT strftime(d, '%Y%m%d') AS first_key, strftime(last_day(d), '%Y%m%d') AS last_key
  FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) r(d)
),
legs AS (
  SELECT l.out_date AS idate, rtrim(l.item_no) AS item_no, rtrim(l.customer) AS customer, 'd' AS kind,
         l.out_qty AS qty, l.sub_amt, l.tax_amt, l.tot_amt
  FROM delivery_line l JOIN months m ON l.out_date BETWEEN m.first_key AND m.last_key
  WHERE rtrim(l.out_gubun) <> ''
  UNION ALL
  SELECT r.ret_date, rtrim(r.item_no), rtrim(r.chain), 'r', -r.ret_qty, -r.sub_amt, -r.tax_amt, -r.tot_amt
  FROM return_line r JOIN months m ON r.ret_date BETWEEN m.first_key AND m.last_key
  WHERE rtrim(r.ret_no) <> ''
  UNION ALL
  SELECT s.move_date, rtrim(s.item_no), rtrim(s.whouse_no), 't', s.qty, s.amt, 0, s.amt
  FROM stock_move s JOIN months m ON s.move_date BETWEEN m.first_key AND m.last_key
  WHERE rtrim(s.move_kind) = 'TR' AND rtrim(s.move_date) <> ''
),
named AS (
  SELECT l.*,
    CASE WHEN kind = 't' THEN repair(w.whouse_name) ELSE repair(s.full_name) END AS chain_name,
    CASE WHEN kind = 't' THEN ws.model_chain_type ELSE s.model_chain_type END AS model_chain_type,
    repair(i.full_name) AS full_name, repair(i.unit) AS unit, repair(i.standard) AS standard
  FROM legs l
  JOIN item_master i ON rtrim(i.item_no) = l.item_no AND rtrim(i.commodity_type) = '4'
  LEFT JOIN store_account s ON rtrim(s.chain_no) = l.customer
  LEFT JOIN warehouse w ON rtrim(w.whouse_no) = l.customer
  LEFT JOIN store_account ws ON rtrim(ws.chain_no) = rtrim(w.chain_no)
)
SELECT idate, item_no, customer, chain_name, full_name, unit, standard,
  CAST(COALESCE(SUM(qty), 0) AS DECIMAL(18,3)) AS qty,
  CAST(COALESCE(SUM(sub_amt), 0) AS DECIMAL(18,2)) AS sub_amt,
  CAST(COALESCE(SUM(tax_amt), 0) AS DECIMAL(18,2)) AS tax_amt,
  CAST(COALESCE(SUM(tot_amt), 0) AS DECIMAL(18,2)) AS tot_amt,
  model_chain_type, '202412' AS ym
FROM named
GROUP BY idate, item_no, customer, chain_name, full_name, unit, standard, model_chain_type
