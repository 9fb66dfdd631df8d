-- NULL, empty, space-only and padded values in every string column.
SELECT 'item_master' AS table_name, 'item_no' AS column_name,
  COUNT(*) FILTER (WHERE item_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE item_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(item_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(item_no, ' *') AND (item_no LIKE ' %' OR item_no LIKE '% ')) AS padded_count
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'full_name' AS column_name,
  COUNT(*) FILTER (WHERE full_name IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE full_name = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(full_name, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(full_name, ' *') AND (full_name LIKE ' %' OR full_name LIKE '% ')) AS padded_count
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'unit' AS column_name,
  COUNT(*) FILTER (WHERE unit IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE unit = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(unit, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(unit, ' *') AND (unit LIKE ' %' OR unit LIKE '% ')) AS padded_count
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'standard' AS column_name,
  COUNT(*) FILTER (WHERE standard IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE standard = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(standard, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(standard, ' *') AND (standard LIKE ' %' OR standard LIKE '% ')) AS padded_count
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'commodity_type' AS column_name,
  COUNT(*) FILTER (WHERE commodity_type IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE commodity_type = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(commodity_type, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(commodity_type, ' *') AND (commodity_type LIKE ' %' OR commodity_type LIKE '% ')) AS padded_count
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'tax_type' AS column_name,
  COUNT(*) FILTER (WHERE tax_type IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE tax_type = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(tax_type, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(tax_type, ' *') AND (tax_type LIKE ' %' OR tax_type LIKE '% ')) AS padded_count
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'maker' AS column_name,
  COUNT(*) FILTER (WHERE maker IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE maker = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(maker, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(maker, ' *') AND (maker LIKE ' %' OR maker LIKE '% ')) AS padded_count
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'origin' AS column_name,
  COUNT(*) FILTER (WHERE origin IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE origin = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(origin, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(origin, ' *') AND (origin LIKE ' %' OR origin LIKE '% ')) AS padded_count
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'barcode' AS column_name,
  COUNT(*) FILTER (WHERE barcode IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE barcode = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(barcode, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(barcode, ' *') AND (barcode LIKE ' %' OR barcode LIKE '% ')) AS padded_count
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'use_yn' AS column_name,
  COUNT(*) FILTER (WHERE use_yn IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE use_yn = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(use_yn, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(use_yn, ' *') AND (use_yn LIKE ' %' OR use_yn LIKE '% ')) AS padded_count
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'reg_date' AS column_name,
  COUNT(*) FILTER (WHERE reg_date IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE reg_date = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(reg_date, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(reg_date, ' *') AND (reg_date LIKE ' %' OR reg_date LIKE '% ')) AS padded_count
FROM item_master
UNION ALL
SELECT 'item_master' AS table_name, 'remark' AS column_name,
  COUNT(*) FILTER (WHERE remark IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE remark = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(remark, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(remark, ' *') AND (remark LIKE ' %' OR remark LIKE '% ')) AS padded_count
FROM item_master
UNION ALL
SELECT 'store_account' AS table_name, 'chain_no' AS column_name,
  COUNT(*) FILTER (WHERE chain_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE chain_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(chain_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(chain_no, ' *') AND (chain_no LIKE ' %' OR chain_no LIKE '% ')) AS padded_count
FROM store_account
UNION ALL
SELECT 'store_account' AS table_name, 'full_name' AS column_name,
  COUNT(*) FILTER (WHERE full_name IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE full_name = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(full_name, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(full_name, ' *') AND (full_name LIKE ' %' OR full_name LIKE '% ')) AS padded_count
FROM store_account
UNION ALL
SELECT 'store_account' AS table_name, 'chain_type' AS column_name,
  COUNT(*) FILTER (WHERE chain_type IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE chain_type = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(chain_type, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(chain_type, ' *') AND (chain_type LIKE ' %' OR chain_type LIKE '% ')) AS padded_count
FROM store_account
UNION ALL
SELECT 'store_account' AS table_name, 'model_chain_type' AS column_name,
  COUNT(*) FILTER (WHERE model_chain_type IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE model_chain_type = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(model_chain_type, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(model_chain_type, ' *') AND (model_chain_type LIKE ' %' OR model_chain_type LIKE '% ')) AS padded_count
FROM store_account
UNION ALL
SELECT 'store_account' AS table_name, 'rechain_no' AS column_name,
  COUNT(*) FILTER (WHERE rechain_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE rechain_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(rechain_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(rechain_no, ' *') AND (rechain_no LIKE ' %' OR rechain_no LIKE '% ')) AS padded_count
FROM store_account
UNION ALL
SELECT 'store_account' AS table_name, 'contract_no' AS column_name,
  COUNT(*) FILTER (WHERE contract_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE contract_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(contract_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(contract_no, ' *') AND (contract_no LIKE ' %' OR contract_no LIKE '% ')) AS padded_count
FROM store_account
UNION ALL
SELECT 'store_account' AS table_name, 'open_date' AS column_name,
  COUNT(*) FILTER (WHERE open_date IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE open_date = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(open_date, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(open_date, ' *') AND (open_date LIKE ' %' OR open_date LIKE '% ')) AS padded_count
FROM store_account
UNION ALL
SELECT 'store_account' AS table_name, 'close_date' AS column_name,
  COUNT(*) FILTER (WHERE close_date IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE close_date = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(close_date, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(close_date, ' *') AND (close_date LIKE ' %' OR close_date LIKE '% ')) AS padded_count
FROM store_account
UNION ALL
SELECT 'warehouse' AS table_name, 'whouse_no' AS column_name,
  COUNT(*) FILTER (WHERE whouse_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE whouse_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(whouse_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(whouse_no, ' *') AND (whouse_no LIKE ' %' OR whouse_no LIKE '% ')) AS padded_count
FROM warehouse
UNION ALL
SELECT 'warehouse' AS table_name, 'whouse_name' AS column_name,
  COUNT(*) FILTER (WHERE whouse_name IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE whouse_name = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(whouse_name, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(whouse_name, ' *') AND (whouse_name LIKE ' %' OR whouse_name LIKE '% ')) AS padded_count
FROM warehouse
UNION ALL
SELECT 'warehouse' AS table_name, 'chain_no' AS column_name,
  COUNT(*) FILTER (WHERE chain_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE chain_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(chain_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(chain_no, ' *') AND (chain_no LIKE ' %' OR chain_no LIKE '% ')) AS padded_count
FROM warehouse
UNION ALL
SELECT 'warehouse' AS table_name, 'whouse_kind' AS column_name,
  COUNT(*) FILTER (WHERE whouse_kind IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE whouse_kind = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(whouse_kind, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(whouse_kind, ' *') AND (whouse_kind LIKE ' %' OR whouse_kind LIKE '% ')) AS padded_count
FROM warehouse
UNION ALL
SELECT 'employee' AS table_name, 'ks_sabun' AS column_name,
  COUNT(*) FILTER (WHERE ks_sabun IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE ks_sabun = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(ks_sabun, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(ks_sabun, ' *') AND (ks_sabun LIKE ' %' OR ks_sabun LIKE '% ')) AS padded_count
FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'ks_name' AS column_name,
  COUNT(*) FILTER (WHERE ks_name IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE ks_name = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(ks_name, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(ks_name, ' *') AND (ks_name LIKE ' %' OR ks_name LIKE '% ')) AS padded_count
FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'ks_busor' AS column_name,
  COUNT(*) FILTER (WHERE ks_busor IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE ks_busor = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(ks_busor, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(ks_busor, ' *') AND (ks_busor LIKE ' %' OR ks_busor LIKE '% ')) AS padded_count
FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'ks_edate' AS column_name,
  COUNT(*) FILTER (WHERE ks_edate IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE ks_edate = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(ks_edate, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(ks_edate, ' *') AND (ks_edate LIKE ' %' OR ks_edate LIKE '% ')) AS padded_count
FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'ks_gubun' AS column_name,
  COUNT(*) FILTER (WHERE ks_gubun IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE ks_gubun = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(ks_gubun, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(ks_gubun, ' *') AND (ks_gubun LIKE ' %' OR ks_gubun LIKE '% ')) AS padded_count
FROM employee
UNION ALL
SELECT 'pay_terms' AS table_name, 'inout_sw_nm' AS column_name,
  COUNT(*) FILTER (WHERE inout_sw_nm IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE inout_sw_nm = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(inout_sw_nm, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(inout_sw_nm, ' *') AND (inout_sw_nm LIKE ' %' OR inout_sw_nm LIKE '% ')) AS padded_count
FROM pay_terms
UNION ALL
SELECT 'pay_terms' AS table_name, 'inout_type' AS column_name,
  COUNT(*) FILTER (WHERE inout_type IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE inout_type = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(inout_type, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(inout_type, ' *') AND (inout_type LIKE ' %' OR inout_type LIKE '% ')) AS padded_count
FROM pay_terms
UNION ALL
SELECT 'pay_terms' AS table_name, 'inout_indate' AS column_name,
  COUNT(*) FILTER (WHERE inout_indate IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE inout_indate = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(inout_indate, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(inout_indate, ' *') AND (inout_indate LIKE ' %' OR inout_indate LIKE '% ')) AS padded_count
FROM pay_terms
UNION ALL
SELECT 'pay_terms' AS table_name, 'inout_chain_no' AS column_name,
  COUNT(*) FILTER (WHERE inout_chain_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE inout_chain_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(inout_chain_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(inout_chain_no, ' *') AND (inout_chain_no LIKE ' %' OR inout_chain_no LIKE '% ')) AS padded_count
FROM pay_terms
UNION ALL
SELECT 'pay_terms' AS table_name, 'inout_sw_jikchak' AS column_name,
  COUNT(*) FILTER (WHERE inout_sw_jikchak IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE inout_sw_jikchak = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(inout_sw_jikchak, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(inout_sw_jikchak, ' *') AND (inout_sw_jikchak LIKE ' %' OR inout_sw_jikchak LIKE '% ')) AS padded_count
FROM pay_terms
UNION ALL
SELECT 'pay_terms' AS table_name, 'inout_gubun' AS column_name,
  COUNT(*) FILTER (WHERE inout_gubun IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE inout_gubun = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(inout_gubun, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(inout_gubun, ' *') AND (inout_gubun LIKE ' %' OR inout_gubun LIKE '% ')) AS padded_count
FROM pay_terms
UNION ALL
SELECT 'opening_stock' AS table_name, 'condate' AS column_name,
  COUNT(*) FILTER (WHERE condate IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE condate = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(condate, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(condate, ' *') AND (condate LIKE ' %' OR condate LIKE '% ')) AS padded_count
FROM opening_stock
UNION ALL
SELECT 'opening_stock' AS table_name, 'whouse_no' AS column_name,
  COUNT(*) FILTER (WHERE whouse_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE whouse_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(whouse_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(whouse_no, ' *') AND (whouse_no LIKE ' %' OR whouse_no LIKE '% ')) AS padded_count
FROM opening_stock
UNION ALL
SELECT 'opening_stock' AS table_name, 'item_no' AS column_name,
  COUNT(*) FILTER (WHERE item_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE item_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(item_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(item_no, ' *') AND (item_no LIKE ' %' OR item_no LIKE '% ')) AS padded_count
FROM opening_stock
UNION ALL
SELECT 'delivery_line' AS table_name, 'out_no' AS column_name,
  COUNT(*) FILTER (WHERE out_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE out_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(out_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(out_no, ' *') AND (out_no LIKE ' %' OR out_no LIKE '% ')) AS padded_count
FROM delivery_line
UNION ALL
SELECT 'delivery_line' AS table_name, 'out_date' AS column_name,
  COUNT(*) FILTER (WHERE out_date IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE out_date = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(out_date, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(out_date, ' *') AND (out_date LIKE ' %' OR out_date LIKE '% ')) AS padded_count
FROM delivery_line
UNION ALL
SELECT 'delivery_line' AS table_name, 'out_gubun' AS column_name,
  COUNT(*) FILTER (WHERE out_gubun IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE out_gubun = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(out_gubun, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(out_gubun, ' *') AND (out_gubun LIKE ' %' OR out_gubun LIKE '% ')) AS padded_count
FROM delivery_line
UNION ALL
SELECT 'delivery_line' AS table_name, 'out_whouse' AS column_name,
  COUNT(*) FILTER (WHERE out_whouse IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE out_whouse = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(out_whouse, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(out_whouse, ' *') AND (out_whouse LIKE ' %' OR out_whouse LIKE '% ')) AS padded_count
FROM delivery_line
UNION ALL
SELECT 'delivery_line' AS table_name, 'customer' AS column_name,
  COUNT(*) FILTER (WHERE customer IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE customer = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(customer, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(customer, ' *') AND (customer LIKE ' %' OR customer LIKE '% ')) AS padded_count
FROM delivery_line
UNION ALL
SELECT 'delivery_line' AS table_name, 'item_no' AS column_name,
  COUNT(*) FILTER (WHERE item_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE item_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(item_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(item_no, ' *') AND (item_no LIKE ' %' OR item_no LIKE '% ')) AS padded_count
FROM delivery_line
UNION ALL
SELECT 'delivery_line' AS table_name, 'item_type' AS column_name,
  COUNT(*) FILTER (WHERE item_type IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE item_type = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(item_type, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(item_type, ' *') AND (item_type LIKE ' %' OR item_type LIKE '% ')) AS padded_count
FROM delivery_line
UNION ALL
SELECT 'return_line' AS table_name, 'ret_no' AS column_name,
  COUNT(*) FILTER (WHERE ret_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE ret_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(ret_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(ret_no, ' *') AND (ret_no LIKE ' %' OR ret_no LIKE '% ')) AS padded_count
FROM return_line
UNION ALL
SELECT 'return_line' AS table_name, 'ret_date' AS column_name,
  COUNT(*) FILTER (WHERE ret_date IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE ret_date = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(ret_date, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(ret_date, ' *') AND (ret_date LIKE ' %' OR ret_date LIKE '% ')) AS padded_count
FROM return_line
UNION ALL
SELECT 'return_line' AS table_name, 'ret_whouse' AS column_name,
  COUNT(*) FILTER (WHERE ret_whouse IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE ret_whouse = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(ret_whouse, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(ret_whouse, ' *') AND (ret_whouse LIKE ' %' OR ret_whouse LIKE '% ')) AS padded_count
FROM return_line
UNION ALL
SELECT 'return_line' AS table_name, 'chain' AS column_name,
  COUNT(*) FILTER (WHERE chain IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE chain = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(chain, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(chain, ' *') AND (chain LIKE ' %' OR chain LIKE '% ')) AS padded_count
FROM return_line
UNION ALL
SELECT 'return_line' AS table_name, 'item_no' AS column_name,
  COUNT(*) FILTER (WHERE item_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE item_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(item_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(item_no, ' *') AND (item_no LIKE ' %' OR item_no LIKE '% ')) AS padded_count
FROM return_line
UNION ALL
SELECT 'return_line' AS table_name, 'item_type' AS column_name,
  COUNT(*) FILTER (WHERE item_type IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE item_type = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(item_type, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(item_type, ' *') AND (item_type LIKE ' %' OR item_type LIKE '% ')) AS padded_count
FROM return_line
UNION ALL
SELECT 'stock_move' AS table_name, 'move_no' AS column_name,
  COUNT(*) FILTER (WHERE move_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE move_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(move_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(move_no, ' *') AND (move_no LIKE ' %' OR move_no LIKE '% ')) AS padded_count
FROM stock_move
UNION ALL
SELECT 'stock_move' AS table_name, 'move_kind' AS column_name,
  COUNT(*) FILTER (WHERE move_kind IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE move_kind = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(move_kind, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(move_kind, ' *') AND (move_kind LIKE ' %' OR move_kind LIKE '% ')) AS padded_count
FROM stock_move
UNION ALL
SELECT 'stock_move' AS table_name, 'move_date' AS column_name,
  COUNT(*) FILTER (WHERE move_date IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE move_date = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(move_date, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(move_date, ' *') AND (move_date LIKE ' %' OR move_date LIKE '% ')) AS padded_count
FROM stock_move
UNION ALL
SELECT 'stock_move' AS table_name, 'whouse_no' AS column_name,
  COUNT(*) FILTER (WHERE whouse_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE whouse_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(whouse_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(whouse_no, ' *') AND (whouse_no LIKE ' %' OR whouse_no LIKE '% ')) AS padded_count
FROM stock_move
UNION ALL
SELECT 'stock_move' AS table_name, 'from_whouse' AS column_name,
  COUNT(*) FILTER (WHERE from_whouse IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE from_whouse = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(from_whouse, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(from_whouse, ' *') AND (from_whouse LIKE ' %' OR from_whouse LIKE '% ')) AS padded_count
FROM stock_move
UNION ALL
SELECT 'stock_move' AS table_name, 'item_no' AS column_name,
  COUNT(*) FILTER (WHERE item_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE item_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(item_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(item_no, ' *') AND (item_no LIKE ' %' OR item_no LIKE '% ')) AS padded_count
FROM stock_move
UNION ALL
SELECT 'ar_ledger' AS table_name, 'condate' AS column_name,
  COUNT(*) FILTER (WHERE condate IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE condate = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(condate, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(condate, ' *') AND (condate LIKE ' %' OR condate LIKE '% ')) AS padded_count
FROM ar_ledger
UNION ALL
SELECT 'ar_ledger' AS table_name, 'chain_no' AS column_name,
  COUNT(*) FILTER (WHERE chain_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE chain_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(chain_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(chain_no, ' *') AND (chain_no LIKE ' %' OR chain_no LIKE '% ')) AS padded_count
FROM ar_ledger
UNION ALL
SELECT 'order_line' AS table_name, 'line' AS column_name,
  COUNT(*) FILTER (WHERE line IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE line = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(line, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(line, ' *') AND (line LIKE ' %' OR line LIKE '% ')) AS padded_count
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'channel' AS column_name,
  COUNT(*) FILTER (WHERE channel IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE channel = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(channel, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(channel, ' *') AND (channel LIKE ' %' OR channel LIKE '% ')) AS padded_count
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'date' AS column_name,
  COUNT(*) FILTER (WHERE date IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE date = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(date, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(date, ' *') AND (date LIKE ' %' OR date LIKE '% ')) AS padded_count
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'chain_no' AS column_name,
  COUNT(*) FILTER (WHERE chain_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE chain_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(chain_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(chain_no, ' *') AND (chain_no LIKE ' %' OR chain_no LIKE '% ')) AS padded_count
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'item_no' AS column_name,
  COUNT(*) FILTER (WHERE item_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE item_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(item_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(item_no, ' *') AND (item_no LIKE ' %' OR item_no LIKE '% ')) AS padded_count
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'unit' AS column_name,
  COUNT(*) FILTER (WHERE unit IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE unit = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(unit, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(unit, ' *') AND (unit LIKE ' %' OR unit LIKE '% ')) AS padded_count
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'time' AS column_name,
  COUNT(*) FILTER (WHERE time IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE time = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(time, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(time, ' *') AND (time LIKE ' %' OR time LIKE '% ')) AS padded_count
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'remark' AS column_name,
  COUNT(*) FILTER (WHERE remark IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE remark = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(remark, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(remark, ' *') AND (remark LIKE ' %' OR remark LIKE '% ')) AS padded_count
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'proc_fg' AS column_name,
  COUNT(*) FILTER (WHERE proc_fg IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE proc_fg = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(proc_fg, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(proc_fg, ' *') AND (proc_fg LIKE ' %' OR proc_fg LIKE '% ')) AS padded_count
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'out_date' AS column_name,
  COUNT(*) FILTER (WHERE out_date IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE out_date = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(out_date, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(out_date, ' *') AND (out_date LIKE ' %' OR out_date LIKE '% ')) AS padded_count
FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'shop_no' AS column_name,
  COUNT(*) FILTER (WHERE shop_no IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE shop_no = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(shop_no, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(shop_no, ' *') AND (shop_no LIKE ' %' OR shop_no LIKE '% ')) AS padded_count
FROM order_line
UNION ALL
SELECT 'shift' AS table_name, 'work_sawon' AS column_name,
  COUNT(*) FILTER (WHERE work_sawon IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE work_sawon = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(work_sawon, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(work_sawon, ' *') AND (work_sawon LIKE ' %' OR work_sawon LIKE '% ')) AS padded_count
FROM shift
UNION ALL
SELECT 'shift' AS table_name, 'work_date' AS column_name,
  COUNT(*) FILTER (WHERE work_date IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE work_date = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(work_date, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(work_date, ' *') AND (work_date LIKE ' %' OR work_date LIKE '% ')) AS padded_count
FROM shift
UNION ALL
SELECT 'shift' AS table_name, 'work_fwork' AS column_name,
  COUNT(*) FILTER (WHERE work_fwork IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE work_fwork = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(work_fwork, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(work_fwork, ' *') AND (work_fwork LIKE ' %' OR work_fwork LIKE '% ')) AS padded_count
FROM shift
UNION ALL
SELECT 'shift' AS table_name, 'work_twork' AS column_name,
  COUNT(*) FILTER (WHERE work_twork IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE work_twork = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(work_twork, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(work_twork, ' *') AND (work_twork LIKE ' %' OR work_twork LIKE '% ')) AS padded_count
FROM shift
UNION ALL
SELECT 'shift' AS table_name, 'hue_time_n' AS column_name,
  COUNT(*) FILTER (WHERE hue_time_n IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE hue_time_n = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(hue_time_n, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(hue_time_n, ' *') AND (hue_time_n LIKE ' %' OR hue_time_n LIKE '% ')) AS padded_count
FROM shift
UNION ALL
SELECT 'shift' AS table_name, 'total_time' AS column_name,
  COUNT(*) FILTER (WHERE total_time IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE total_time = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(total_time, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(total_time, ' *') AND (total_time LIKE ' %' OR total_time LIKE '% ')) AS padded_count
FROM shift
UNION ALL
SELECT 'shift' AS table_name, 'holiday' AS column_name,
  COUNT(*) FILTER (WHERE holiday IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE holiday = '') AS empty_count,
  COUNT(*) FILTER (WHERE regexp_full_match(holiday, ' +')) AS space_only_count,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(holiday, ' *') AND (holiday LIKE ' %' OR holiday LIKE '% ')) AS padded_count
FROM shift
