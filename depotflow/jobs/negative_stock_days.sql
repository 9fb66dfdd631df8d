-- Days on which an item's book stock in a warehouse is below zero; a day is the
-- first of a negative run when the previous movement day of that warehouse and
-- item within the month closed at zero or above, or there was none.
WITH ledger AS (
  SELECT out_date AS move_date, rtrim(out_whouse) AS whouse_no, rtrim(item_no) AS item_no,
         CAST(-out_qty AS DECIMAL(18,3)) AS signed_qty
  FROM delivery_line
  UNION ALL
  SELECT ret_date, rtrim(ret_whouse), rtrim(item_no), ret_qty FROM return_line
  UNION ALL
  SELECT move_date, rtrim(whouse_no), rtrim(item_no),
         CAST(CASE WHEN rtrim(move_kind) = 'PR' THEN -qty ELSE qty END AS DECIMAL(18,3))
  FROM stock_move WHERE rtrim(move_kind) IN ('PI', 'PR', 'AD', 'TR')
  UNION ALL
  SELECT move_date, rtrim(from_whouse), rtrim(item_no), CAST(-qty AS DECIMAL(18,3))
  FROM stock_move WHERE rtrim(move_kind) = 'TR' AND COALESCE(rtrim(from_whouse), '') <> ''
),
daily AS (
  SELECT whouse_no, item_no, move_date, substr(move_date, 1, 6) AS ym,
         COALESCE(SUM(signed_qty) FILTER (WHERE signed_qty > 0), 0) AS in_qty,
         COALESCE(-SUM(signed_qty) FILTER (WHERE signed_qty < 0), 0) AS out_qty,
         COALESCE(SUM(signed_qty), 0) AS net
  FROM ledger
  WHERE regexp_full_match(move_date, '[0-9]{8}') AND try_strptime(move_date, '%Y%m%d') IS NOT NULL
    AND substr(move_date, 1, 4) = '2024' AND COALESCE(item_no, '') <> ''
  GROUP BY 1, 2, 3
),
opening AS (
  SELECT rtrim(whouse_no) AS whouse_no, rtrim(item_no) AS item_no, substr(condate, 1, 6) AS ym,
         SUM(mat_qty) AS mat_qty
  FROM opening_stock WHERE substr(condate, 7, 2) = '00'
  GROUP BY 1, 2, 3
),
rolled AS (
  SELECT d.whouse_no, d.item_no, CAST(strptime(d.move_date, '%Y%m%d') AS DATE) AS day,
         CAST(d.in_qty AS DECIMAL(18,3)) AS in_qty,
         CAST(d.out_qty AS DECIMAL(18,3)) AS out_qty,
         CAST(COALESCE(o.mat_qty, 0) + SUM(d.net) OVER (
                PARTITION BY d.whouse_no, d.item_no, d.ym ORDER BY d.move_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,3)) AS closing_qty
  FROM daily d
  LEFT JOIN opening o ON o.whouse_no = d.whouse_no AND o.item_no = d.item_no AND o.ym = d.ym
),
flagged AS (
  SELECT whouse_no, item_no, day, closing_qty,
         COALESCE(lag(closing_qty) OVER (
           PARTITION BY whouse_no, item_no, strftime(day, '%Y%m') ORDER BY day) >= 0, true) AS first_negative
  FROM rolled
)
SELECT whouse_no, item_no, day, closing_qty, first_negative FROM flagged WHERE closing_qty < 0
