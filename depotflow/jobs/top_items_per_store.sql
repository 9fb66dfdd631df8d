-- The ten items with the largest net sales per store and month.
WITH lines AS (
  SELECT rtrim(customer) AS chain_no, rtrim(item_no) AS item_no, substr(out_date, 1, 6) AS ym, sub_amt AS amt, 1 AS d
  FROM delivery_line
  WHERE regexp_full_match(out_date, '[0-9]{8}') AND try_strptime(out_date, '%Y%m%d') IS NOT NULL
  UNION ALL
  SELECT rtrim(chain), rtrim(item_no), substr(ret_date, 1, 6), sub_amt, 0
  FROM return_line
  WHERE regexp_full_match(ret_date, '[0-9]{8}') AND try_strptime(ret_date, '%Y%m%d') IS NOT NULL
),
net AS (
  SELECT chain_no, item_no, ym,
    CAST(COALESCE(SUM(amt) FILTER (WHERE d = 1), 0) - COALESCE(SUM(amt) FILTER (WHERE d = 0), 0) AS DECIMAL(18,2)) AS net_sub_amt
  FROM lines WHERE item_no <> '' GROUP BY chain_no, item_no, ym
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY chain_no, ym ORDER BY net_sub_amt DESC, item_no ASC) AS item_rank
  FROM net
)
SELECT chain_no, ym, CAST(item_rank AS INTEGER) AS item_rank, item_no, net_sub_amt
FROM ranked WHERE item_rank <= 10
