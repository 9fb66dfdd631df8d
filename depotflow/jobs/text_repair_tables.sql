-- Per string column: non-NULL values, values the repair changes, unchanged values still non-ASCII.
SELECT 'item_master' AS table_name, 'item_no' AS column_name,
  COUNT(item_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(item_no) <> item_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(item_no) = item_no AND regexp_matches(item_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'full_name' AS column_name,
  COUNT(full_name) AS non_null,
  COUNT(*) FILTER (WHERE repair(full_name) <> full_name) AS repaired,
  COUNT(*) FILTER (WHERE repair(full_name) = full_name AND regexp_matches(full_name, '[^\x00-\x7F]')) AS left_non_ascii
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'unit' AS column_name,
  COUNT(unit) AS non_null,
  COUNT(*) FILTER (WHERE repair(unit) <> unit) AS repaired,
  COUNT(*) FILTER (WHERE repair(unit) = unit AND regexp_matches(unit, '[^\x00-\x7F]')) AS left_non_ascii
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'standard' AS column_name,
  COUNT(standard) AS non_null,
  COUNT(*) FILTER (WHERE repair(standard) <> standard) AS repaired,
  COUNT(*) FILTER (WHERE repair(standard) = standard AND regexp_matches(standard, '[^\x00-\x7F]')) AS left_non_ascii
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'commodity_type' AS column_name,
  COUNT(commodity_type) AS non_null,
  COUNT(*) FILTER (WHERE repair(commodity_type) <> commodity_type) AS repaired,
  COUNT(*) FILTER (WHERE repair(commodity_type) = commodity_type AND regexp_matches(commodity_type, '[^\x00-\x7F]')) AS left_non_ascii
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'tax_type' AS column_name,
  COUNT(tax_type) AS non_null,
  COUNT(*) FILTER (WHERE repair(tax_type) <> tax_type) AS repaired,
  COUNT(*) FILTER (WHERE repair(tax_type) = tax_type AND regexp_matches(tax_type, '[^\x00-\x7F]')) AS left_non_ascii
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'maker' AS column_name,
  COUNT(maker) AS non_null,
  COUNT(*) FILTER (WHERE repair(maker) <> maker) AS repaired,
  COUNT(*) FILTER (WHERE repair(maker) = maker AND regexp_matches(maker, '[^\x00-\x7F]')) AS left_non_ascii
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'origin' AS column_name,
  COUNT(origin) AS non_null,
  COUNT(*) FILTER (WHERE repair(origin) <> origin) AS repaired,
  COUNT(*) FILTER (WHERE repair(origin) = origin AND regexp_matches(origin, '[^\x00-\x7F]')) AS left_non_ascii
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'barcode' AS column_name,
  COUNT(barcode) AS non_null,
  COUNT(*) FILTER (WHERE repair(barcode) <> barcode) AS repaired,
  COUNT(*) FILTER (WHERE repair(barcode) = barcode AND regexp_matches(barcode, '[^\x00-\x7F]')) AS left_non_ascii
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'use_yn' AS column_name,
  COUNT(use_yn) AS non_null,
  COUNT(*) FILTER (WHERE repair(use_yn) <> use_yn) AS repaired,
  COUNT(*) FILTER (WHERE repair(use_yn) = use_yn AND regexp_matches(use_yn, '[^\x00-\x7F]')) AS left_non_ascii
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'reg_date' AS column_name,
  COUNT(reg_date) AS non_null,
  COUNT(*) FILTER (WHERE repair(reg_date) <> reg_date) AS repaired,
  COUNT(*) FILTER (WHERE repair(reg_date) = reg_date AND regexp_matches(reg_date, '[^\x00-\x7F]')) AS left_non_ascii
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'remark' AS column_name,
  COUNT(remark) AS non_null,
  COUNT(*) FILTER (WHERE repair(remark) <> remark) AS repaired,
  COUNT(*) FILTER (WHERE repair(remark) = remark AND regexp_matches(remark, '[^\x00-\x7F]')) AS left_non_ascii
FROM item_master
UNION ALL
SELECT 'store_account' AS table_name, 'chain_no' AS column_name,
  COUNT(chain_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(chain_no) <> chain_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(chain_no) = chain_no AND regexp_matches(chain_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM store_account
UNION ALL
SELECT 'store_account' AS table_name, 'full_name' AS column_name,
  COUNT(full_name) AS non_null,
  COUNT(*) FILTER (WHERE repair(full_name) <> full_name) AS repaired,
  COUNT(*) FILTER (WHERE repair(full_name) = full_name AND regexp_matches(full_name, '[^\x00-\x7F]')) AS left_non_ascii
FROM store_account
UNION ALL
SELECT 'store_account' AS table_name, 'chain_type' AS column_name,
  COUNT(chain_type) AS non_null,
  COUNT(*) FILTER (WHERE repair(chain_type) <> chain_type) AS repaired,
  COUNT(*) FILTER (WHERE repair(chain_type) = chain_type AND regexp_matches(chain_type, '[^\x00-\x7F]')) AS left_non_ascii
FROM store_account
UNION ALL
SELECT 'store_account' AS table_name, 'model_chain_type' AS column_name,
  COUNT(model_chain_type) AS non_null,
  COUNT(*) FILTER (WHERE repair(model_chain_type) <> model_chain_type) AS repaired,
  COUNT(*) FILTER (WHERE repair(model_chain_type) = model_chain_type AND regexp_matches(model_chain_type, '[^\x00-\x7F]')) AS left_non_ascii
FROM store_account
UNION ALL
SELECT 'store_account' AS table_name, 'rechain_no' AS column_name,
  COUNT(rechain_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(rechain_no) <> rechain_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(rechain_no) = rechain_no AND regexp_matches(rechain_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM store_account
UNION ALL
SELECT 'store_account' AS table_name, 'contract_no' AS column_name,
  COUNT(contract_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(contract_no) <> contract_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(contract_no) = contract_no AND regexp_matches(contract_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM store_account
UNION ALL
SELECT 'store_account' AS table_name, 'open_date' AS column_name,
  COUNT(open_date) AS non_null,
  COUNT(*) FILTER (WHERE repair(open_date) <> open_date) AS repaired,
  COUNT(*) FILTER (WHERE repair(open_date) = open_date AND regexp_matches(open_date, '[^\x00-\x7F]')) AS left_non_ascii
FROM store_account
UNION ALL
SELECT 'store_account' AS table_name, 'close_date' AS column_name,
  COUNT(close_date) AS non_null,
  COUNT(*) FILTER (WHERE repair(close_date) <> close_date) AS repaired,
  COUNT(*) FILTER (WHERE repair(close_date) = close_date AND regexp_matches(close_date, '[^\x00-\x7F]')) AS left_non_ascii
FROM store_account
UNION ALL
SELECT 'warehouse' AS table_name, 'whouse_no' AS column_name,
  COUNT(whouse_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(whouse_no) <> whouse_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(whouse_no) = whouse_no AND regexp_matches(whouse_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM warehouse
UNION ALL
SELECT 'warehouse' AS table_name, 'whouse_name' AS column_name,
  COUNT(whouse_name) AS non_null,
  COUNT(*) FILTER (WHERE repair(whouse_name) <> whouse_name) AS repaired,
  COUNT(*) FILTER (WHERE repair(whouse_name) = whouse_name AND regexp_matches(whouse_name, '[^\x00-\x7F]')) AS left_non_ascii
FROM warehouse
UNION ALL
SELECT 'warehouse' AS table_name, 'chain_no' AS column_name,
  COUNT(chain_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(chain_no) <> chain_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(chain_no) = chain_no AND regexp_matches(chain_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM warehouse
UNION ALL
SELECT 'warehouse' AS table_name, 'whouse_kind' AS column_name,
  COUNT(whouse_kind) AS non_null,
  COUNT(*) FILTER (WHERE repair(whouse_kind) <> whouse_kind) AS repaired,
  COUNT(*) FILTER (WHERE repair(whouse_kind) = whouse_kind AND regexp_matches(whouse_kind, '[^\x00-\x7F]')) AS left_non_ascii
FROM warehouse
UNION ALL
SELECT 'employee' AS table_name, 'ks_sabun' AS column_name,
  COUNT(ks_sabun) AS non_null,
  COUNT(*) FILTER (WHERE repair(ks_sabun) <> ks_sabun) AS repaired,
  COUNT(*) FILTER (WHERE repair(ks_sabun) = ks_sabun AND regexp_matches(ks_sabun, '[^\x00-\x7F]')) AS left_non_ascii
FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'ks_name' AS column_name,
  COUNT(ks_name) AS non_null,
  COUNT(*) FILTER (WHERE repair(ks_name) <> ks_name) AS repaired,
  COUNT(*) FILTER (WHERE repair(ks_name) = ks_name AND regexp_matches(ks_name, '[^\x00-\x7F]')) AS left_non_ascii
FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'ks_busor' AS column_name,
  COUNT(ks_busor) AS non_null,
  COUNT(*) FILTER (WHERE repair(ks_busor) <> ks_busor) AS repaired,
  COUNT(*) FILTER (WHERE repair(ks_busor) = ks_busor AND regexp_matches(ks_busor, '[^\x00-\x7F]')) AS left_non_ascii
FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'ks_edate' AS column_name,
  COUNT(ks_edate) AS non_null,
  COUNT(*) FILTER (WHERE repair(ks_edate) <> ks_edate) AS repaired,
  COUNT(*) FILTER (WHERE repair(ks_edate) = ks_edate AND regexp_matches(ks_edate, '[^\x00-\x7F]')) AS left_non_ascii
FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'ks_gubun' AS column_name,
  COUNT(ks_gubun) AS non_null,
  COUNT(*) FILTER (WHERE repair(ks_gubun) <> ks_gubun) AS repaired,
  COUNT(*) FILTER (WHERE repair(ks_gubun) = ks_gubun AND regexp_matches(ks_gubun, '[^\x00-\x7F]')) AS left_non_ascii
FROM employee
UNION ALL
SELECT 'pay_terms' AS table_name, 'inout_sw_nm' AS column_name,
  COUNT(inout_sw_nm) AS non_null,
  COUNT(*) FILTER (WHERE repair(inout_sw_nm) <> inout_sw_nm) AS repaired,
  COUNT(*) FILTER (WHERE repair(inout_sw_nm) = inout_sw_nm AND regexp_matches(inout_sw_nm, '[^\x00-\x7F]')) AS left_non_ascii
FROM pay_terms
UNION ALL
SELECT 'pay_terms' AS table_name, 'inout_type' AS column_name,
  COUNT(inout_type) AS non_null,
  COUNT(*) FILTER (WHERE repair(inout_type) <> inout_type) AS repaired,
  COUNT(*) FILTER (WHERE repair(inout_type) = inout_type AND regexp_matches(inout_type, '[^\x00-\x7F]')) AS left_non_ascii
FROM pay_terms
UNION ALL
SELECT 'pay_terms' AS table_name, 'inout_indate' AS column_name,
  COUNT(inout_indate) AS non_null,
  COUNT(*) FILTER (WHERE repair(inout_indate) <> inout_indate) AS repaired,
  COUNT(*) FILTER (WHERE repair(inout_indate) = inout_indate AND regexp_matches(inout_indate, '[^\x00-\x7F]')) AS left_non_ascii
FROM pay_terms
UNION ALL
SELECT 'pay_terms' AS table_name, 'inout_chain_no' AS column_name,
  COUNT(inout_chain_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(inout_chain_no) <> inout_chain_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(inout_chain_no) = inout_chain_no AND regexp_matches(inout_chain_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM pay_terms
UNION ALL
SELECT 'pay_terms' AS table_name, 'inout_sw_jikchak' AS column_name,
  COUNT(inout_sw_jikchak) AS non_null,
  COUNT(*) FILTER (WHERE repair(inout_sw_jikchak) <> inout_sw_jikchak) AS repaired,
  COUNT(*) FILTER (WHERE repair(inout_sw_jikchak) = inout_sw_jikchak AND regexp_matches(inout_sw_jikchak, '[^\x00-\x7F]')) AS left_non_ascii
FROM pay_terms
UNION ALL
SELECT 'pay_terms' AS table_name, 'inout_gubun' AS column_name,
  COUNT(inout_gubun) AS non_null,
  COUNT(*) FILTER (WHERE repair(inout_gubun) <> inout_gubun) AS repaired,
  COUNT(*) FILTER (WHERE repair(inout_gubun) = inout_gubun AND regexp_matches(inout_gubun, '[^\x00-\x7F]')) AS left_non_ascii
FROM pay_terms
UNION ALL
SELECT 'opening_stock' AS table_name, 'condate' AS column_name,
  COUNT(condate) AS non_null,
  COUNT(*) FILTER (WHERE repair(condate) <> condate) AS repaired,
  COUNT(*) FILTER (WHERE repair(condate) = condate AND regexp_matches(condate, '[^\x00-\x7F]')) AS left_non_ascii
FROM opening_stock
UNION ALL
SELECT 'opening_stock' AS table_name, 'whouse_no' AS column_name,
  COUNT(whouse_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(whouse_no) <> whouse_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(whouse_no) = whouse_no AND regexp_matches(whouse_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM opening_stock
UNION ALL
SELECT 'opening_stock' AS table_name, 'item_no' AS column_name,
  COUNT(item_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(item_no) <> item_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(item_no) = item_no AND regexp_matches(item_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM opening_stock
UNION ALL
SELECT 'delivery_line' AS table_name, 'out_no' AS column_name,
  COUNT(out_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(out_no) <> out_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(out_no) = out_no AND regexp_matches(out_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM delivery_line
UNION ALL
SELECT 'delivery_line' AS table_name, 'out_date' AS column_name,
  COUNT(out_date) AS non_null,
  COUNT(*) FILTER (WHERE repair(out_date) <> out_date) AS repaired,
  COUNT(*) FILTER (WHERE repair(out_date) = out_date AND regexp_matches(out_date, '[^\x00-\x7F]')) AS left_non_ascii
FROM delivery_line
UNION ALL
SELECT 'delivery_line' AS table_name, 'out_gubun' AS column_name,
  COUNT(out_gubun) AS non_null,
  COUNT(*) FILTER (WHERE repair(out_gubun) <> out_gubun) AS repaired,
  COUNT(*) FILTER (WHERE repair(out_gubun) = out_gubun AND regexp_matches(out_gubun, '[^\x00-\x7F]')) AS left_non_ascii
FROM delivery_line
UNION ALL
SELECT 'delivery_line' AS table_name, 'out_whouse' AS column_name,
  COUNT(out_whouse) AS non_null,
  COUNT(*) FILTER (WHERE repair(out_whouse) <> out_whouse) AS repaired,
  COUNT(*) FILTER (WHERE repair(out_whouse) = out_whouse AND regexp_matches(out_whouse, '[^\x00-\x7F]')) AS left_non_ascii
FROM delivery_line
UNION ALL
SELECT 'delivery_line' AS table_name, 'customer' AS column_name,
  COUNT(customer) AS non_null,
  COUNT(*) FILTER (WHERE repair(customer) <> customer) AS repaired,
  COUNT(*) FILTER (WHERE repair(customer) = customer AND regexp_matches(customer, '[^\x00-\x7F]')) AS left_non_ascii
FROM delivery_line
UNION ALL
SELECT 'delivery_line' AS table_name, 'item_no' AS column_name,
  COUNT(item_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(item_no) <> item_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(item_no) = item_no AND regexp_matches(item_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM delivery_line
UNION ALL
SELECT 'delivery_line' AS table_name, 'item_type' AS column_name,
  COUNT(item_type) AS non_null,
  COUNT(*) FILTER (WHERE repair(item_type) <> item_type) AS repaired,
  COUNT(*) FILTER (WHERE repair(item_type) = item_type AND regexp_matches(item_type, '[^\x00-\x7F]')) AS left_non_ascii
FROM delivery_line
UNION ALL
SELECT 'return_line' AS table_name, 'ret_no' AS column_name,
  COUNT(ret_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(ret_no) <> ret_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(ret_no) = ret_no AND regexp_matches(ret_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM return_line
UNION ALL
SELECT 'return_line' AS table_name, 'ret_date' AS column_name,
  COUNT(ret_date) AS non_null,
  COUNT(*) FILTER (WHERE repair(ret_date) <> ret_date) AS repaired,
  COUNT(*) FILTER (WHERE repair(ret_date) = ret_date AND regexp_matches(ret_date, '[^\x00-\x7F]')) AS left_non_ascii
FROM return_line
UNION ALL
SELECT 'return_line' AS table_name, 'ret_whouse' AS column_name,
  COUNT(ret_whouse) AS non_null,
  COUNT(*) FILTER (WHERE repair(ret_whouse) <> ret_whouse) AS repaired,
  COUNT(*) FILTER (WHERE repair(ret_whouse) = ret_whouse AND regexp_matches(ret_whouse, '[^\x00-\x7F]')) AS left_non_ascii
FROM return_line
UNION ALL
SELECT 'return_line' AS table_name, 'chain' AS column_name,
  COUNT(chain) AS non_null,
  COUNT(*) FILTER (WHERE repair(chain) <> chain) AS repaired,
  COUNT(*) FILTER (WHERE repair(chain) = chain AND regexp_matches(chain, '[^\x00-\x7F]')) AS left_non_ascii
FROM return_line
UNION ALL
SELECT 'return_line' AS table_name, 'item_no' AS column_name,
  COUNT(item_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(item_no) <> item_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(item_no) = item_no AND regexp_matches(item_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM return_line
UNION ALL
SELECT 'return_line' AS table_name, 'item_type' AS column_name,
  COUNT(item_type) AS non_null,
  COUNT(*) FILTER (WHERE repair(item_type) <> item_type) AS repaired,
  COUNT(*) FILTER (WHERE repair(item_type) = item_type AND regexp_matches(item_type, '[^\x00-\x7F]')) AS left_non_ascii
FROM return_line
UNION ALL
SELECT 'stock_move' AS table_name, 'move_no' AS column_name,
  COUNT(move_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(move_no) <> move_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(move_no) = move_no AND regexp_matches(move_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM stock_move
UNION ALL
SELECT 'stock_move' AS table_name, 'move_kind' AS column_name,
  COUNT(move_kind) AS non_null,
  COUNT(*) FILTER (WHERE repair(move_kind) <> move_kind) AS repaired,
  COUNT(*) FILTER (WHERE repair(move_kind) = move_kind AND regexp_matches(move_kind, '[^\x00-\x7F]')) AS left_non_ascii
FROM stock_move
UNION ALL
SELECT 'stock_move' AS table_name, 'move_date' AS column_name,
  COUNT(move_date) AS non_null,
  COUNT(*) FILTER (WHERE repair(move_date) <> move_date) AS repaired,
  COUNT(*) FILTER (WHERE repair(move_date) = move_date AND regexp_matches(move_date, '[^\x00-\x7F]')) AS left_non_ascii
FROM stock_move
UNION ALL
SELECT 'stock_move' AS table_name, 'whouse_no' AS column_name,
  COUNT(whouse_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(whouse_no) <> whouse_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(whouse_no) = whouse_no AND regexp_matches(whouse_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM stock_move
UNION ALL
SELECT 'stock_move' AS table_name, 'from_whouse' AS column_name,
  COUNT(from_whouse) AS non_null,
  COUNT(*) FILTER (WHERE repair(from_whouse) <> from_whouse) AS repaired,
  COUNT(*) FILTER (WHERE repair(from_whouse) = from_whouse AND regexp_matches(from_whouse, '[^\x00-\x7F]')) AS left_non_ascii
FROM stock_move
UNION ALL
SELECT 'stock_move' AS table_name, 'item_no' AS column_name,
  COUNT(item_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(item_no) <> item_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(item_no) = item_no AND regexp_matches(item_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM stock_move
UNION ALL
SELECT 'ar_ledger' AS table_name, 'condate' AS column_name,
  COUNT(condate) AS non_null,
  COUNT(*) FILTER (WHERE repair(condate) <> condate) AS repaired,
  COUNT(*) FILTER (WHERE repair(condate) = condate AND regexp_matches(condate, '[^\x00-\x7F]')) AS left_non_ascii
FROM ar_ledger
UNION ALL
SELECT 'ar_ledger' AS table_name, 'chain_no' AS column_name,
  COUNT(chain_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(chain_no) <> chain_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(chain_no) = chain_no AND regexp_matches(chain_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM ar_ledger
UNION ALL
SELECT 'order_line' AS table_name, 'line' AS column_name,
  COUNT(line) AS non_null,
  COUNT(*) FILTER (WHERE repair(line) <> line) AS repaired,
  COUNT(*) FILTER (WHERE repair(line) = line AND regexp_matches(line, '[^\x00-\x7F]')) AS left_non_ascii
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'channel' AS column_name,
  COUNT(channel) AS non_null,
  COUNT(*) FILTER (WHERE repair(channel) <> channel) AS repaired,
  COUNT(*) FILTER (WHERE repair(channel) = channel AND regexp_matches(channel, '[^\x00-\x7F]')) AS left_non_ascii
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'date' AS column_name,
  COUNT(date) AS non_null,
  COUNT(*) FILTER (WHERE repair(date) <> date) AS repaired,
  COUNT(*) FILTER (WHERE repair(date) = date AND regexp_matches(date, '[^\x00-\x7F]')) AS left_non_ascii
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'chain_no' AS column_name,
  COUNT(chain_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(chain_no) <> chain_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(chain_no) = chain_no AND regexp_matches(chain_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'item_no' AS column_name,
  COUNT(item_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(item_no) <> item_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(item_no) = item_no AND regexp_matches(item_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'unit' AS column_name,
  COUNT(unit) AS non_null,
  COUNT(*) FILTER (WHERE repair(unit) <> unit) AS repaired,
  COUNT(*) FILTER (WHERE repair(unit) = unit AND regexp_matches(unit, '[^\x00-\x7F]')) AS left_non_ascii
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'time' AS column_name,
  COUNT(time) AS non_null,
  COUNT(*) FILTER (WHERE repair(time) <> time) AS repaired,
  COUNT(*) FILTER (WHERE repair(time) = time AND regexp_matches(time, '[^\x00-\x7F]')) AS left_non_ascii
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'remark' AS column_name,
  COUNT(remark) AS non_null,
  COUNT(*) FILTER (WHERE repair(remark) <> remark) AS repaired,
  COUNT(*) FILTER (WHERE repair(remark) = remark AND regexp_matches(remark, '[^\x00-\x7F]')) AS left_non_ascii
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'proc_fg' AS column_name,
  COUNT(proc_fg) AS non_null,
  COUNT(*) FILTER (WHERE repair(proc_fg) <> proc_fg) AS repaired,
  COUNT(*) FILTER (WHERE repair(proc_fg) = proc_fg AND regexp_matches(proc_fg, '[^\x00-\x7F]')) AS left_non_ascii
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'out_date' AS column_name,
  COUNT(out_date) AS non_null,
  COUNT(*) FILTER (WHERE repair(out_date) <> out_date) AS repaired,
  COUNT(*) FILTER (WHERE repair(out_date) = out_date AND regexp_matches(out_date, '[^\x00-\x7F]')) AS left_non_ascii
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'shop_no' AS column_name,
  COUNT(shop_no) AS non_null,
  COUNT(*) FILTER (WHERE repair(shop_no) <> shop_no) AS repaired,
  COUNT(*) FILTER (WHERE repair(shop_no) = shop_no AND regexp_matches(shop_no, '[^\x00-\x7F]')) AS left_non_ascii
FROM order_line
UNION ALL
SELECT 'shift' AS table_name, 'work_sawon' AS column_name,
  COUNT(work_sawon) AS non_null,
  COUNT(*) FILTER (WHERE repair(work_sawon) <> work_sawon) AS repaired,
  COUNT(*) FILTER (WHERE repair(work_sawon) = work_sawon AND regexp_matches(work_sawon, '[^\x00-\x7F]')) AS left_non_ascii
FROM shift
UNION ALL
SELECT 'shift' AS table_name, 'work_date' AS column_name,
  COUNT(work_date) AS non_null,
  COUNT(*) FILTER (WHERE repair(work_date) <> work_date) AS repaired,
  COUNT(*) FILTER (WHERE repair(work_date) = work_date AND regexp_matches(work_date, '[^\x00-\x7F]')) AS left_non_ascii
FROM shift
UNION ALL
SELECT 'shift' AS table_name, 'work_fwork' AS column_name,
  COUNT(work_fwork) AS non_null,
  COUNT(*) FILTER (WHERE repair(work_fwork) <> work_fwork) AS repaired,
  COUNT(*) FILTER (WHERE repair(work_fwork) = work_fwork AND regexp_matches(work_fwork, '[^\x00-\x7F]')) AS left_non_ascii
FROM shift
UNION ALL
SELECT 'shift' AS table_name, 'work_twork' AS column_name,
  COUNT(work_twork) AS non_null,
  COUNT(*) FILTER (WHERE repair(work_twork) <> work_twork) AS repaired,
  COUNT(*) FILTER (WHERE repair(work_twork) = work_twork AND regexp_matches(work_twork, '[^\x00-\x7F]')) AS left_non_ascii
FROM shift
UNION ALL
SELECT 'shift' AS table_name, 'hue_time_n' AS column_name,
  COUNT(hue_time_n) AS non_null,
  COUNT(*) FILTER (WHERE repair(hue_time_n) <> hue_time_n) AS repaired,
  COUNT(*) FILTER (WHERE repair(hue_time_n) = hue_time_n AND regexp_matches(hue_time_n, '[^\x00-\x7F]')) AS left_non_ascii
FROM shift
UNION ALL
SELECT 'shift' AS table_name, 'total_time' AS column_name,
  COUNT(total_time) AS non_null,
  COUNT(*) FILTER (WHERE repair(total_time) <> total_time) AS repaired,
  COUNT(*) FILTER (WHERE repair(total_time) = total_time AND regexp_matches(total_time, '[^\x00-\x7F]')) AS left_non_ascii
FROM shift
UNION ALL
SELECT 'shift' AS table_name, 'holiday' AS column_name,
  COUNT(holiday) AS non_null,
  COUNT(*) FILTER (WHERE repair(holiday) <> holiday) AS repaired,
  COUNT(*) FILTER (WHERE repair(holiday) = holiday AND regexp_matches(holiday, '[^\x00-\x7F]')) AS left_non_ascii
FROM shift
