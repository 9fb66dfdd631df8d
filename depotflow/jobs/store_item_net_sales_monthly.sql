-- Net quantity, sales and cost per store, item and month, deliveries less returns.
WITH lines AS (
  SELECT rtrim(customer) AS chain_no, rtrim(item_no) AS item_no, substr(out_date, 1, 6) AS ym,
         1 AS d, out_qty AS qty, sub_amt, p_cost
  FROM delivery_line
  WHERE regexp_full_match(out_date, '[0-9]{8}') AND try_strptime(out_date, '%Y%m%d') IS NOT NULL
  UNION ALL
  SELECT rtrim(chain), rtrim(item_no), substr(ret_date, 1, 6), 0, ret_qty, sub_amt, p_cost
  FROM return_line
  WHERE regexp_full_match(ret_date, '[0-9]{8}') AND try_strptime(ret_date, '%Y%m%d') IS NOT NULL
)
SELECT chain_no, item_no, ym,
  CAST(COALESCE(SUM(qty) FILTER (WHERE d = 1), 0) - COALESCE(SUM(qty) FILTER (WHERE d = 0), 0) AS DECIMAL(18,3)) AS net_qty,
  CAST(COALESCE(SUM(sub_amt) FILTER (WHERE d = 1), 0) - COALESCE(SUM(sub_amt) FILTER (WHERE d = 0), 0) AS DECIMAL(18,2)) AS net_sub_amt,
  CAST(COALESCE(SUM(p_cost) FILTER (WHERE d = 1), 0) - COALESCE(SUM(p_cost) FILTER (WHERE d = 0), 0) AS DECIMAL(18,2)) AS net_cost,
  COUNT(*) FILTER (WHERE d = 1) AS delivery_lines,
  COUNT(*) FILTER (WHERE d = 0) AS return_lines
FROM lines
WHERE item_no <> ''
GROUP BY chain_no, item_no, ym
