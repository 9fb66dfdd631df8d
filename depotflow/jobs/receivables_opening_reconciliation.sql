-- Computed closing receivable of each month against the next month's stored opening.
WITH l AS (
  SELECT rtrim(chain_no) AS chain_no, condate, chaamt - daeamt AS diff
  FROM ar_ledger
),
valid AS (
  SELECT * FROM l
  WHERE regexp_full_match(condate, '[0-9]{8}') AND try_strptime(condate, '%Y%m%d') IS NOT NULL
),
zero AS (
  SELECT * FROM l
  WHERE regexp_full_match(condate, '[0-9]{6}00')
    AND try_strptime(substr(condate, 1, 6) || '01', '%Y%m%d') IS NOT NULL
),
months AS (
  SELECT strftime(d, '%Y%m') AS ym, strftime(d + INTERVAL 1 MONTH, '%Y%m') AS next_ym
  FROM range(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) r(d)
),
keys AS (
  SELECT DISTINCT chain_no, substr(condate, 1, 6) AS ym FROM valid
  UNION SELECT DISTINCT chain_no, substr(condate, 1, 6) FROM zero
  UNION SELECT DISTINCT z.chain_no, m.ym FROM zero z JOIN months m ON substr(z.condate, 1, 6) = m.next_ym
),
sums AS (
  SELECT k.chain_no, k.ym,
    COALESCE((SELECT SUM(diff) FROM zero z WHERE z.chain_no = k.chain_no AND z.condate = k.ym || '00'), 0) AS o,
    COALESCE((SELECT SUM(diff) FROM valid v WHERE v.chain_no = k.chain_no AND substr(v.condate, 1, 6) = k.ym), 0) AS mv,
    COALESCE((SELECT SUM(diff) FROM zero z WHERE z.chain_no = k.chain_no AND z.condate = m.next_ym || '00'), 0) AS n
  FROM keys k JOIN months m ON k.ym = m.ym
)
SELECT chain_no, ym,
  CAST(o AS DECIMAL(18,2)) AS opening,
  CAST(mv AS DECIMAL(18,2)) AS movement,
  CAST(o + mv AS DECIMAL(18,2)) AS closing,
  CAST(n AS DECIMAL(18,2)) AS next_opening,
  CAST(n - o - mv AS DECIMAL(18,2)) AS difference
FROM sums
