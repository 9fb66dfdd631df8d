-- Price and tax per contract kind after package fallbacks, per item.
SELECT item_no,
  CASE WHEN package_model_price = 0 THEN model_price ELSE package_model_price END AS model_price_eff,
  CASE WHEN package_model_tax = 0 THEN model_tax ELSE package_model_tax END AS model_tax_eff,
  CASE WHEN package_chain_price = 0 THEN chain_price ELSE package_chain_price END AS chain_price_eff,
  CASE WHEN package_chain_tax = 0 THEN chain_tax ELSE package_chain_tax END AS chain_tax_eff,
  COALESCE(package_model_price <> 0, false) AS uses_package_model,
  COALESCE(package_chain_price <> 0, false) AS uses_package_chain,
  CASE WHEN rtrim(tax_type) = '1' THEN 'Tax' ELSE 'No Tax' END AS tax_label
FROM item_master
