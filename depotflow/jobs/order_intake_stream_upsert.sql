-- Final table of current order lines: the latest version of each line.
SELECT line, channel, date, chain_no, item_no, unit, qty, time, remark, proc_fg, out_date, shop_no, reg_dt
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY line ORDER BY reg_dt DESC) AS rn FROM order_line
) WHERE rn = 1
