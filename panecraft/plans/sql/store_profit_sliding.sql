-- Profit per store over 30-second windows starting every 10 seconds.
WITH v AS (SELECT seq, publish_ts, store_id, product_id, (sell_price - buy_rate) * pieces_sold AS profit, epoch_us(publish_ts) AS us, unix_timestamp
  FROM shop_sales
  WHERE store_location IN ('Bangalore', 'Mumbai')
    AND pieces_sold IS NOT NULL AND buy_rate IS NOT NULL AND sell_price IS NOT NULL)
SELECT store_id, make_timestamp(s * 10000000) AS window_start, make_timestamp(s * 10000000 + 30000000) AS window_end,
       CAST(sum(profit) AS BIGINT) AS profit
FROM (SELECT v.*, us // 10000000 - k AS s FROM v CROSS JOIN range(3) t(k)) GROUP BY store_id, s
