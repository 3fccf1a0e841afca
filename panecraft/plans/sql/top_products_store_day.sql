-- Five most profitable products per store and day.
WITH s AS (SELECT *, CAST(publish_ts AT TIME ZONE 'UTC' AS DATE) AS day, (sell_price - buy_rate) * pieces_sold AS profit
  FROM shop_sales WHERE pieces_sold IS NOT NULL AND buy_rate IS NOT NULL AND sell_price IS NOT NULL),
p AS (SELECT store_id, day, product_id, CAST(sum(profit) AS BIGINT) AS profit FROM s
      WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY store_id, day, product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id, day ORDER BY profit DESC, product_id ASC) AS rk FROM p)
SELECT store_id, day, CAST(rk AS INTEGER) AS rank, product_id, profit FROM r WHERE rk <= 5
