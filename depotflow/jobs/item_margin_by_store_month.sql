-- Gross margin and margin rate per store, item and month, deliveries less returns.
WITH lines AS (
  SELECT rtrim(customer) AS chain_no, rtrim(item_no) AS item_no, substr(out_date, 1, 6) AS ym, 1 AS d, sub_amt, p_cost
  FROM delivery_line WHERE regexp_full_match(out_date, '[0-9]{8}') AND try_strptime(out_date, '%Y%m%d') IS NOT NULL
  UNION ALL
  SELECT rtrim(chain), rtrim(item_no), substr(ret_date, 1, 6), 0, sub_amt, p_cost
  FROM return_line WHERE regexp_full_match(ret_date, '[0-9]{8}') AND try_strptime(ret_date, '%Y%m%d') IS NOT NULL
),
net AS (
  SELECT chain_no, item_no, ym,
    CAST(COALESCE(SUM(sub_amt) FILTER (WHERE d = 1), 0) - COALESCE(SUM(sub_amt) FILTER (WHERE d = 0), 0) AS DECIMAL(18,2)) AS net_sub_amt,
    CAST(COALESCE(SUM(p_cost) FILTER (WHERE d = 1), 0) - COALESCE(SUM(p_cost) FILTER (WHERE d = 0), 0) AS DECIMAL(18,2)) AS net_cost
  FROM lines WHERE item_no <> '' GROUP BY 1, 2, 3
),
m AS (
  SELECT *, CAST(net_sub_amt - net_cost AS DECIMAL(18,2)) AS gross_margin,
    CAST((net_sub_amt - net_cost) * 100 AS HUGEINT) AS a, CAST(net_sub_amt * 100 AS HUGEINT) AS b
  FROM net
)
SELECT chain_no, item_no, ym, net_sub_amt, net_cost, gross_margin,
  CASE WHEN b > 0 THEN CAST(CAST(sign(a) * ((2 * abs(a) * 10000 + b) // (2 * b)) AS DECIMAL(38,0)) / 10000 AS DECIMAL(18,4)) END AS margin_rate
FROM m
