-- The current order lines of 20241218 with the ordering store's parent account.
WITH cur AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY line ORDER BY reg_dt DESC) AS rn
    FROM order_line WHERE line IN (SELECT line FROM order_line WHERE date = '20241218')
  ) WHERE rn = 1 AND date = '20241218'
)
SELECT o.line, o.channel, o.date, o.chain_no, o.item_no, o.unit, o.qty, o.time, o.remark, o.proc_fg, o.out_date,
  o.shop_no, o.reg_dt, rtrim(s.rechain_no) AS rechain_no, repair(p.full_name) AS full_name
FROM cur o
JOIN store_account s ON rtrim(s.chain_no) = rtrim(o.chain_no)
JOIN store_account p ON rtrim(p.chain_no) = rtrim(s.rechain_no)
