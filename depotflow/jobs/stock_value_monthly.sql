-- Month-end stock quantity and value per warehouse for each month of 2024: the
-- month's opening plus its signed movements, summed over the non-blank items,
-- with the number of items whose closing quantity is not zero.
WITH ledger AS (
  SELECT out_date AS move_date, rtrim(out_whouse) AS whouse_no, rtrim(item_no) AS item_no,
         CAST(-out_qty AS DECIMAL(18,3)) AS q, CAST(-p_cost AS DECIMAL(18,2)) AS a
  FROM delivery_line
  UNION ALL
  SELECT ret_date, rtrim(ret_whouse), rtrim(item_no), ret_qty, p_cost FROM return_line
  UNION ALL
  SELECT move_date, rtrim(whouse_no), rtrim(item_no),
         CAST(CASE WHEN rtrim(move_kind) = 'PR' THEN -qty ELSE qty END AS DECIMAL(18,3)),
         CAST(CASE WHEN rtrim(move_kind) = 'PR' THEN -amt ELSE amt END AS DECIMAL(18,2))
  FROM stock_move WHERE rtrim(move_kind) IN ('PI', 'PR', 'AD', 'TR')
  UNION ALL
  SELECT move_date, rtrim(from_whouse), rtrim(item_no), CAST(-qty AS DECIMAL(18,3)), CAST(-amt AS DECIMAL(18,2))
  FROM stock_move WHERE rtrim(move_kind) = 'TR' AND COALESCE(rtrim(from_whouse), '') <> ''
),
posts AS (
  SELECT whouse_no, item_no, substr(move_date, 1, 6) AS ym, q, a
  FROM ledger
  WHERE regexp_full_match(move_date, '[0-9]{8}') AND try_strptime(move_date, '%Y%m%d') IS NOT NULL
    AND substr(move_date, 1, 4) = '2024'
  UNION ALL
  SELECT rtrim(whouse_no), rtrim(item_no), substr(condate, 1, 6), mat_qty, mat_amt
  FROM opening_stock
  WHERE regexp_full_match(condate, '[0-9]{8}') AND substr(condate, 7, 2) = '00'
    AND TRY_CAST(substr(condate, 5, 2) AS INTEGER) BETWEEN 1 AND 12 AND substr(condate, 1, 4) = '2024'
),
per_item AS (
  SELECT whouse_no, item_no, ym, COALESCE(SUM(q), 0) AS q, COALESCE(SUM(a), 0) AS a
  FROM posts WHERE COALESCE(item_no, '') <> ''
  GROUP BY 1, 2, 3
)
SELECT whouse_no, ym,
       CAST(SUM(q) AS DECIMAL(18,3)) AS closing_qty,
       CAST(SUM(a) AS DECIMAL(18,2)) AS closing_amt,
       COUNT(*) FILTER (WHERE q <> 0) AS items
FROM per_item
GROUP BY 1, 2
