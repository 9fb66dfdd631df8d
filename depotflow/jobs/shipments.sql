-- Signed shipment lines to the twenty mapped stores, 20241101 through 20241218.
WITH smap AS (
  SELECT chain_no, 'Store ' || CAST((ROW_NUMBER() OVER (ORDER BY chain_no) - 1) % 5 AS VARCHAR) AS chain_name
  FROM (SELECT rtrim(chain_no) AS chain_no FROM store_account ORDER BY 1 LIMIT 20)
),
legs AS (
  SELECT out_date AS k, rtrim(customer) AS chain_no, rtrim(item_no) AS item_no, out_qty AS qty, sub_amt, tax_amt, tot_amt
  FROM delivery_line WHERE rtrim(out_gubun) <> '' AND out_date BETWEEN '20241101' AND '20241218'
  UNION ALL
  SELECT ret_date, rtrim(chain), rtrim(item_no), -ret_qty, -sub_amt, -tax_amt, -tot_amt
  FROM return_line WHERE rtrim(ret_no) <> '' AND ret_date BETWEEN '20241101' AND '20241218'
  UNION ALL
  SELECT move_date, NULL, rtrim(item_no), qty, amt, 0, amt
  FROM stock_move WHERE rtrim(move_kind) = 'TR' AND rtrim(move_date) <> '' AND move_date BETWEEN '20241101' AND '20241218'
)
SELECT CAST(try_strptime(l.k, '%Y%m%d') AS DATE) AS sale_dy, l.chain_no, s.chain_name, l.item_no,
  repair(i.full_name) AS item_name, repair(i.unit) AS unit, repair(i.standard) AS standard,
  CAST(COALESCE(l.qty, 0) AS DECIMAL(18,3)) AS qty, CAST(COALESCE(l.sub_amt, 0) AS DECIMAL(18,2)) AS sub_amt,
  CAST(COALESCE(l.tax_amt, 0) AS DECIMAL(18,2)) AS tax_amt, CAST(COALESCE(l.tot_amt, 0) AS DECIMAL(18,2)) AS tot_amt
FROM legs l
JOIN smap s ON s.chain_no = l.chain_no
LEFT JOIN item_master i ON rtrim(i.item_no) = l.item_no
WHERE regexp_full_match(l.k, '[0-9]{8}') AND try_strptime(l.k, '%Y%m%d') IS NOT NULL
