-- Monthly quantity and value moved between each pair of warehouses.
SELECT substr(move_date, 1, 6) AS ym, rtrim(from_whouse) AS from_whouse, rtrim(whouse_no) AS to_whouse,
  CAST(COALESCE(SUM(qty), 0) AS DECIMAL(18,3)) AS qty,
  CAST(COALESCE(SUM(amt), 0) AS DECIMAL(18,2)) AS amt,
  COUNT(*) AS lines,
  COUNT(DISTINCT CASE WHEN rtrim(item_no) <> '' THEN rtrim(item_no) END) AS items
FROM stock_move
WHERE rtrim(move_kind) = 'TR'
  AND regexp_full_match(move_date, '[0-9]{8}') AND try_strptime(move_date, '%Y%m%d') IS NOT NULL
  AND COALESCE(rtrim(from_whouse), '') <> ''
GROUP BY 1, 2, 3
