-- Every item_master row with every string column repaired.
SELECT repair(item_no) AS item_no,
  repair(full_name) AS full_name,
  repair(unit) AS unit,
  repair(standard) AS standard,
  repair(commodity_type) AS commodity_type,
  repair(tax_type) AS tax_type,
  chain_price,
  model_price,
  package_chain_price,
  package_model_price,
  chain_tax,
  model_tax,
  package_chain_tax,
  package_model_tax,
  repair(maker) AS maker,
  repair(origin) AS origin,
  repair(barcode) AS barcode,
  repair(use_yn) AS use_yn,
  repair(reg_date) AS reg_date,
  repair(remark) AS remark
FROM item_master
