-- Exact repeated rows per table.
WITH c AS (
  SELECT 'item_master' AS table_name, copies FROM (SELECT *, COUNT(*) AS copies FROM item_master GROUP BY ALL)
  UNION ALL
  SELECT 'store_account' AS table_name, copies FROM (SELECT *, COUNT(*) AS copies FROM store_account GROUP BY ALL)
  UNION ALL
  SELECT 'warehouse' AS table_name, copies FROM (SELECT *, COUNT(*) AS copies FROM warehouse GROUP BY ALL)
  UNION ALL
  SELECT 'employee' AS table_name, copies FROM (SELECT *, COUNT(*) AS copies FROM employee GROUP BY ALL)
  UNION ALL
  SELECT 'pay_terms' AS table_name, copies FROM (SELECT *, COUNT(*) AS copies FROM pay_terms GROUP BY ALL)
  UNION ALL
  SELECT 'opening_stock' AS table_name, copies FROM (SELECT *, COUNT(*) AS copies FROM opening_stock GROUP BY ALL)
  UNION ALL
  SELECT 'delivery_line' AS table_name, copies FROM (SELECT *, COUNT(*) AS copies FROM delivery_line GROUP BY ALL)
  UNION ALL
  SELECT 'return_line' AS table_name, copies FROM (SELECT *, COUNT(*) AS copies FROM return_line GROUP BY ALL)
  UNION ALL
  SELECT 'stock_move' AS table_name, copies FROM (SELECT *, COUNT(*) AS copies FROM stock_move GROUP BY ALL)
  UNION ALL
  SELECT 'ar_ledger' AS table_name, copies FROM (SELECT *, COUNT(*) AS copies FROM ar_ledger GROUP BY ALL)
  UNION ALL
  SELECT 'order_line' AS table_name, copies FROM (SELECT *, COUNT(*) AS copies FROM order_line GROUP BY ALL)
  UNION ALL
  SELECT 'shift' AS table_name, copies FROM (SELECT *, COUNT(*) AS copies FROM shift GROUP BY ALL)
)
SELECT table_name, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows, CAST(MAX(copies) AS BIGINT) AS max_copies
FROM c GROUP BY table_name
