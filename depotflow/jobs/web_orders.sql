-- Web order lines of the twenty mapped stores with out_date after 20241100, at list price.
WITH smap AS (
  SELECT chain_no, 'Store ' || CAST((ROW_NUMBER() OVER (ORDER BY chain_no) - 1) % 5 AS VARCHAR) AS chain_name
  FROM (SELECT rtrim(chain_no) AS chain_no FROM store_account ORDER BY 1 LIMIT 20)
)
SELECT CAST(try_strptime(o.date, '%Y%m%d') AS DATE) AS order_date, o.chain_no, o.item_no, o.unit AS unit_code,
  CAST(COALESCE(o.qty, 0) AS DECIMAL(18,3)) AS qty, o.time, o.remark, o.proc_fg, o.out_date AS sale_dy, o.shop_no, o.line,
  repair(i.full_name) AS full_name, repair(i.unit) AS unit, repair(i.standard) AS standard,
  CAST(COALESCE(i.chain_price, 0) AS DECIMAL(18,2)) AS chain_price,
  CAST(COALESCE(ROUND(o.qty * i.chain_price, 4), 0) AS DECIMAL(18,4)) AS amount,
  s.chain_name
FROM order_line o
JOIN smap s ON s.chain_no = rtrim(o.chain_no)
JOIN item_master i ON rtrim(i.item_no) = rtrim(o.item_no)
WHERE o.channel = 'web' AND o.out_date > '20241100'
  AND regexp_full_match(o.date, '[0-9]{8}') AND try_strptime(o.date, '%Y%m%d') IS NOT NULL
