-- Codes in movements and masters that point to no master row.
SELECT 'delivery_line' AS table_name, 'item_no' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.item_no) NOT IN (SELECT rtrim(item_no) FROM item_master WHERE item_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.item_no)) FILTER (WHERE rtrim(x.item_no) NOT IN (SELECT rtrim(item_no) FROM item_master WHERE item_no IS NOT NULL)) AS orphan_values
FROM delivery_line x WHERE rtrim(x.item_no) <> ''
UNION ALL
SELECT 'return_line' AS table_name, 'item_no' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.item_no) NOT IN (SELECT rtrim(item_no) FROM item_master WHERE item_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.item_no)) FILTER (WHERE rtrim(x.item_no) NOT IN (SELECT rtrim(item_no) FROM item_master WHERE item_no IS NOT NULL)) AS orphan_values
FROM return_line x WHERE rtrim(x.item_no) <> ''
UNION ALL
SELECT 'stock_move' AS table_name, 'item_no' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.item_no) NOT IN (SELECT rtrim(item_no) FROM item_master WHERE item_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.item_no)) FILTER (WHERE rtrim(x.item_no) NOT IN (SELECT rtrim(item_no) FROM item_master WHERE item_no IS NOT NULL)) AS orphan_values
FROM stock_move x WHERE rtrim(x.item_no) <> ''
UNION ALL
SELECT 'order_line' AS table_name, 'item_no' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.item_no) NOT IN (SELECT rtrim(item_no) FROM item_master WHERE item_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.item_no)) FILTER (WHERE rtrim(x.item_no) NOT IN (SELECT rtrim(item_no) FROM item_master WHERE item_no IS NOT NULL)) AS orphan_values
FROM order_line x WHERE rtrim(x.item_no) <> ''
UNION ALL
SELECT 'opening_stock' AS table_name, 'item_no' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.item_no) NOT IN (SELECT rtrim(item_no) FROM item_master WHERE item_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.item_no)) FILTER (WHERE rtrim(x.item_no) NOT IN (SELECT rtrim(item_no) FROM item_master WHERE item_no IS NOT NULL)) AS orphan_values
FROM opening_stock x WHERE rtrim(x.item_no) <> ''
UNION ALL
SELECT 'delivery_line' AS table_name, 'customer' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.customer) NOT IN (SELECT rtrim(chain_no) FROM store_account WHERE chain_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.customer)) FILTER (WHERE rtrim(x.customer) NOT IN (SELECT rtrim(chain_no) FROM store_account WHERE chain_no IS NOT NULL)) AS orphan_values
FROM delivery_line x WHERE rtrim(x.customer) <> ''
UNION ALL
SELECT 'return_line' AS table_name, 'chain' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.chain) NOT IN (SELECT rtrim(chain_no) FROM store_account WHERE chain_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.chain)) FILTER (WHERE rtrim(x.chain) NOT IN (SELECT rtrim(chain_no) FROM store_account WHERE chain_no IS NOT NULL)) AS orphan_values
FROM return_line x WHERE rtrim(x.chain) <> ''
UNION ALL
SELECT 'ar_ledger' AS table_name, 'chain_no' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.chain_no) NOT IN (SELECT rtrim(chain_no) FROM store_account WHERE chain_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.chain_no)) FILTER (WHERE rtrim(x.chain_no) NOT IN (SELECT rtrim(chain_no) FROM store_account WHERE chain_no IS NOT NULL)) AS orphan_values
FROM ar_ledger x WHERE rtrim(x.chain_no) <> ''
UNION ALL
SELECT 'order_line' AS table_name, 'chain_no' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.chain_no) NOT IN (SELECT rtrim(chain_no) FROM store_account WHERE chain_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.chain_no)) FILTER (WHERE rtrim(x.chain_no) NOT IN (SELECT rtrim(chain_no) FROM store_account WHERE chain_no IS NOT NULL)) AS orphan_values
FROM order_line x WHERE rtrim(x.chain_no) <> ''
UNION ALL
SELECT 'pay_terms' AS table_name, 'inout_chain_no' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.inout_chain_no) NOT IN (SELECT rtrim(chain_no) FROM store_account WHERE chain_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.inout_chain_no)) FILTER (WHERE rtrim(x.inout_chain_no) NOT IN (SELECT rtrim(chain_no) FROM store_account WHERE chain_no IS NOT NULL)) AS orphan_values
FROM pay_terms x WHERE rtrim(x.inout_chain_no) <> ''
UNION ALL
SELECT 'warehouse' AS table_name, 'chain_no' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.chain_no) NOT IN (SELECT rtrim(chain_no) FROM store_account WHERE chain_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.chain_no)) FILTER (WHERE rtrim(x.chain_no) NOT IN (SELECT rtrim(chain_no) FROM store_account WHERE chain_no IS NOT NULL)) AS orphan_values
FROM warehouse x WHERE rtrim(x.chain_no) <> ''
UNION ALL
SELECT 'store_account' AS table_name, 'rechain_no' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.rechain_no) NOT IN (SELECT rtrim(chain_no) FROM store_account WHERE chain_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.rechain_no)) FILTER (WHERE rtrim(x.rechain_no) NOT IN (SELECT rtrim(chain_no) FROM store_account WHERE chain_no IS NOT NULL)) AS orphan_values
FROM store_account x WHERE rtrim(x.rechain_no) <> ''
UNION ALL
SELECT 'delivery_line' AS table_name, 'out_whouse' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.out_whouse) NOT IN (SELECT rtrim(whouse_no) FROM warehouse WHERE whouse_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.out_whouse)) FILTER (WHERE rtrim(x.out_whouse) NOT IN (SELECT rtrim(whouse_no) FROM warehouse WHERE whouse_no IS NOT NULL)) AS orphan_values
FROM delivery_line x WHERE rtrim(x.out_whouse) <> ''
UNION ALL
SELECT 'return_line' AS table_name, 'ret_whouse' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.ret_whouse) NOT IN (SELECT rtrim(whouse_no) FROM warehouse WHERE whouse_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.ret_whouse)) FILTER (WHERE rtrim(x.ret_whouse) NOT IN (SELECT rtrim(whouse_no) FROM warehouse WHERE whouse_no IS NOT NULL)) AS orphan_values
FROM return_line x WHERE rtrim(x.ret_whouse) <> ''
UNION ALL
SELECT 'stock_move' AS table_name, 'whouse_no' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.whouse_no) NOT IN (SELECT rtrim(whouse_no) FROM warehouse WHERE whouse_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.whouse_no)) FILTER (WHERE rtrim(x.whouse_no) NOT IN (SELECT rtrim(whouse_no) FROM warehouse WHERE whouse_no IS NOT NULL)) AS orphan_values
FROM stock_move x WHERE rtrim(x.whouse_no) <> ''
UNION ALL
SELECT 'stock_move' AS table_name, 'from_whouse' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.from_whouse) NOT IN (SELECT rtrim(whouse_no) FROM warehouse WHERE whouse_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.from_whouse)) FILTER (WHERE rtrim(x.from_whouse) NOT IN (SELECT rtrim(whouse_no) FROM warehouse WHERE whouse_no IS NOT NULL)) AS orphan_values
FROM stock_move x WHERE rtrim(x.from_whouse) <> ''
UNION ALL
SELECT 'order_line' AS table_name, 'shop_no' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.shop_no) NOT IN (SELECT rtrim(whouse_no) FROM warehouse WHERE whouse_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.shop_no)) FILTER (WHERE rtrim(x.shop_no) NOT IN (SELECT rtrim(whouse_no) FROM warehouse WHERE whouse_no IS NOT NULL)) AS orphan_values
FROM order_line x WHERE rtrim(x.shop_no) <> ''
UNION ALL
SELECT 'opening_stock' AS table_name, 'whouse_no' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.whouse_no) NOT IN (SELECT rtrim(whouse_no) FROM warehouse WHERE whouse_no IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.whouse_no)) FILTER (WHERE rtrim(x.whouse_no) NOT IN (SELECT rtrim(whouse_no) FROM warehouse WHERE whouse_no IS NOT NULL)) AS orphan_values
FROM opening_stock x WHERE rtrim(x.whouse_no) <> ''
UNION ALL
SELECT 'shift' AS table_name, 'work_sawon' AS column_name, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE rtrim(x.work_sawon) NOT IN (SELECT rtrim(ks_sabun) FROM employee WHERE ks_sabun IS NOT NULL)) AS orphan_rows,
  COUNT(DISTINCT rtrim(x.work_sawon)) FILTER (WHERE rtrim(x.work_sawon) NOT IN (SELECT rtrim(ks_sabun) FROM employee WHERE ks_sabun IS NOT NULL)) AS orphan_values
FROM shift x WHERE rtrim(x.work_sawon) <> ''
