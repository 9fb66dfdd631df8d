-- Net sales by month, store type and commodity class with subtotals and a grand total.
WITH lines AS (
  SELECT rtrim(customer) AS chain_no, rtrim(item_no) AS item_no, substr(out_date, 1, 6) AS ym, sub_amt AS amt
  FROM delivery_line
  WHERE regexp_full_match(out_date, '[0-9]{8}') AND try_strptime(out_date, '%Y%m%d') IS NOT NULL
  UNION ALL
  SELECT rtrim(chain), rtrim(item_no), substr(ret_date, 1, 6), -sub_amt
  FROM return_line
  WHERE regexp_full_match(ret_date, '[0-9]{8}') AND try_strptime(ret_date, '%Y%m%d') IS NOT NULL
),
typed AS (
  SELECT l.ym,
    CASE WHEN COALESCE(rtrim(s.chain_type), '') = '' THEN 'none' ELSE rtrim(s.chain_type) END AS chain_type,
    CASE WHEN COALESCE(rtrim(i.commodity_type), '') = '' THEN 'none' ELSE rtrim(i.commodity_type) END AS commodity_type,
    l.amt
  FROM lines l
  LEFT JOIN store_account s ON rtrim(s.chain_no) = l.chain_no
  LEFT JOIN item_master i ON rtrim(i.item_no) = l.item_no
  WHERE l.item_no <> ''
)
SELECT CAST(3 - (CASE WHEN GROUPING(commodity_type) = 1 THEN 1 ELSE 0 END)
              - (CASE WHEN GROUPING(chain_type) = 1 THEN 1 ELSE 0 END)
              - (CASE WHEN GROUPING(ym) = 1 THEN 1 ELSE 0 END) AS INTEGER) AS level,
       ym, chain_type, commodity_type,
       CAST(COALESCE(SUM(amt), 0) AS DECIMAL(18,2)) AS net_sub_amt,
       COUNT(*) AS line_count
FROM typed
GROUP BY ROLLUP (ym, chain_type, commodity_type)
