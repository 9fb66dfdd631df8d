-- Current receivable per store for the run date 2024-12-18 (postings from 20241200 on).
WITH opening AS (
  SELECT rtrim(chain_no) AS chain_no, SUM(chaamt - daeamt) AS junmisu
  FROM ar_ledger WHERE condate = '20241200' GROUP BY 1
),
sums AS (
  SELECT rtrim(chain_no) AS chain_no,
    COALESCE(SUM(foodlineamt), 0) AS foodlineamt, COALESCE(SUM(royaltyamt), 0) AS royaltyamt,
    COALESCE(SUM(posamt), 0) AS posamt, COALESCE(SUM(advamt), 0) AS advamt,
    COALESCE(SUM(etcamt), 0) + COALESCE(SUM(callamt), 0) AS etcamt,
    COALESCE(SUM(cashamt), 0) AS cashamt, COALESCE(SUM(cardamt), 0) AS cardamt, COALESCE(SUM(ticketamt), 0) AS ticketamt
  FROM ar_ledger WHERE condate >= '20241200' GROUP BY 1
)
SELECT s.chain_no, repair(a.full_name) AS chain_name,
  CAST(COALESCE(o.junmisu, 0) AS DECIMAL(18,2)) AS junmisu,
  CAST(foodlineamt AS DECIMAL(18,2)) AS foodlineamt, CAST(royaltyamt AS DECIMAL(18,2)) AS royaltyamt,
  CAST(posamt AS DECIMAL(18,2)) AS posamt, CAST(advamt AS DECIMAL(18,2)) AS advamt, CAST(etcamt AS DECIMAL(18,2)) AS etcamt,
  CAST(cashamt AS DECIMAL(18,2)) AS cashamt, CAST(cardamt AS DECIMAL(18,2)) AS cardamt, CAST(ticketamt AS DECIMAL(18,2)) AS ticketamt,
  CAST(COALESCE(o.junmisu, 0) + foodlineamt + royaltyamt + posamt + advamt + etcamt - cashamt - cardamt - ticketamt AS DECIMAL(18,2)) AS misu
FROM sums s
LEFT JOIN opening o ON o.chain_no = s.chain_no
LEFT JOIN store_account a ON rtrim(a.chain_no) = s.chain_no
