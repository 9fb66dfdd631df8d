-- Charges, payments and net per store account and month over dated ledger rows.
SELECT rtrim(l.chain_no) AS chain_no, substr(l.condate, 1, 6) AS ym, repair(ANY_VALUE(s.full_name)) AS chain_name,
  CAST(COALESCE(SUM(foodlineamt), 0) + COALESCE(SUM(royaltyamt), 0) + COALESCE(SUM(posamt), 0)
     + COALESCE(SUM(advamt), 0) + COALESCE(SUM(etcamt), 0) + COALESCE(SUM(callamt), 0) AS DECIMAL(18,2)) AS charges,
  CAST(COALESCE(SUM(cashamt), 0) + COALESCE(SUM(cardamt), 0) + COALESCE(SUM(ticketamt), 0) AS DECIMAL(18,2)) AS payments,
  CAST(charges - payments AS DECIMAL(18,2)) AS net,
  COUNT(*) AS rows
FROM ar_ledger l LEFT JOIN store_account s ON rtrim(s.chain_no) = rtrim(l.chain_no)
WHERE regexp_full_match(l.condate, '[0-9]{8}') AND try_strptime(l.condate, '%Y%m%d') IS NOT NULL
GROUP BY 1, 2
