-- One day's raw web order lines, as stored.
SELECT * FROM order_line WHERE channel = 'web' AND date = '20241218'
