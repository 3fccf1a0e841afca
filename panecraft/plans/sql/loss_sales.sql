-- Loss-making valid sales.
WITH v AS (SELECT seq, publish_ts, store_id, product_id, (sell_price - buy_rate) * pieces_sold AS profit, epoch_us(publish_ts) AS us, unix_timestamp
  FROM shop_sales
  WHERE store_location IN ('Bangalore', 'Mumbai')
    AND pieces_sold IS NOT NULL AND buy_rate IS NOT NULL AND sell_price IS NOT NULL)
SELECT seq, publish_ts, store_id, product_id, CAST(profit AS BIGINT) AS profit, CAST(-profit AS BIGINT) AS loss
FROM v WHERE profit < 0
