-- Current receivables (run date 2024-12-18) rolled up to each top parent account.
WITH RECURSIVE acc AS (
  SELECT rtrim(chain_no) AS node, rtrim(rechain_no) AS parent FROM store_account
),
nxt AS (
  SELECT a.node,
    CASE WHEN a.parent IS NOT NULL AND a.parent <> '' AND a.parent <> a.node
              AND a.parent IN (SELECT node FROM acc) THEN a.parent END AS next
  FROM acc a
),
walk(start, cur, path, steps, done, top, depth) AS (
  SELECT node, node, [node], 0, false, CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER) FROM nxt
  UNION ALL
  SELECT w.start, n.next, list_append(w.path, n.next), w.steps + 1,
    n.next IS NULL OR list_contains(w.path, n.next),
    CASE WHEN n.next IS NULL THEN w.cur
         WHEN list_contains(w.path, n.next) THEN list_min(w.path[list_position(w.path, n.next):]) END,
    CASE WHEN n.next IS NULL THEN w.steps
         WHEN list_contains(w.path, n.next) THEN w.steps + 1 END
  FROM walk w JOIN nxt n ON n.node = w.cur
  WHERE NOT w.done
),
tops AS (SELECT start AS chain_no, top, depth FROM walk WHERE done),
opening AS (
  SELECT rtrim(chain_no) AS chain_no, SUM(chaamt - daeamt) AS junmisu
  FROM ar_ledger WHERE condate = '20241200' GROUP BY 1
),
balance AS (
  SELECT rtrim(l.chain_no) AS chain_no,
    COALESCE(ANY_VALUE(o.junmisu), 0)
    + COALESCE(SUM(foodlineamt), 0) + COALESCE(SUM(royaltyamt), 0) + COALESCE(SUM(posamt), 0) + COALESCE(SUM(advamt), 0)
    + COALESCE(SUM(etcamt), 0) + COALESCE(SUM(callamt), 0)
    - COALESCE(SUM(cashamt), 0) - COALESCE(SUM(cardamt), 0) - COALESCE(SUM(ticketamt), 0) AS misu
  FROM ar_ledger l LEFT JOIN opening o ON o.chain_no = rtrim(l.chain_no)
  WHERE l.condate >= '20241200'
  GROUP BY 1
)
SELECT COALESCE(t.top, b.chain_no) AS top_chain_no,
  COUNT(*) AS member_count,
  CAST(SUM(b.misu) AS DECIMAL(18,2)) AS misu_total,
  CAST(MAX(COALESCE(t.depth, 0)) AS INTEGER) AS depth_max
FROM balance b LEFT JOIN tops t ON t.chain_no = b.chain_no
GROUP BY 1
