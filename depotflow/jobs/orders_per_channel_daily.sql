-- Daily order volume per channel; a line is current only in the group of its latest row.
WITH d AS (
  SELECT line, channel, date, chain_no, item_no, unit, qty, time, remark, proc_fg, out_date, shop_no, reg_dt,
         COUNT(*) AS copies
  FROM order_line
  GROUP BY ALL
),
ranked AS (
  SELECT *,
    COUNT(*) OVER (PARTITION BY date, channel, line) AS versions,
    ROW_NUMBER() OVER (PARTITION BY line ORDER BY reg_dt DESC) = 1 AS is_current
  FROM d
)
SELECT date, channel,
  CAST(SUM(copies) AS BIGINT) AS raw_rows,
  COUNT(*) AS distinct_rows,
  COUNT(*) FILTER (WHERE is_current) AS current_lines,
  COUNT(DISTINCT line) FILTER (WHERE versions > 1) AS edited_lines,
  COUNT(DISTINCT rtrim(chain_no)) FILTER (WHERE is_current) AS stores,
  CAST(COALESCE(SUM(qty) FILTER (WHERE is_current), 0) AS DECIMAL(18,3)) AS current_qty
FROM ranked
GROUP BY date, channel
