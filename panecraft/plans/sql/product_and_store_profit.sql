-- Product sessions unioned with store 20-second windows.
WITH v AS (SELECT seq, publish_ts, store_id, product_id, (sell_price - buy_rate) * pieces_sold AS profit, epoch_us(publish_ts) AS us, unix_timestamp
  FROM shop_sales
  WHERE store_location IN ('Bangalore', 'Mumbai')
    AND pieces_sold IS NOT NULL AND buy_rate IS NOT NULL AND sell_price IS NOT NULL),
o AS (SELECT *, max(us) OVER (PARTITION BY product_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pus FROM v),
f AS (SELECT *, sum(CASE WHEN pus IS NULL OR us - pus >= 3000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY product_id ORDER BY us RANGE UNBOUNDED PRECEDING) AS sid FROM o),
ps AS (SELECT product_id, make_timestamp(min(us)) AS window_start, make_timestamp(max(us) + 3000000) AS window_end,
              count(*) AS n_rows, CAST(sum(profit) AS BIGINT) AS profit
       FROM f GROUP BY product_id, sid),
st AS (SELECT store_id, make_timestamp(wi * 20000000) AS window_start, make_timestamp((wi + 1) * 20000000) AS window_end,
              CAST(sum(profit) AS BIGINT) AS profit
       FROM (SELECT *, us // 20000000 AS wi FROM v) GROUP BY store_id, wi)
SELECT product_id AS key, 'Product Profit' AS label, window_start, window_end, profit FROM ps
UNION ALL
SELECT store_id AS key, 'Store Profit' AS label, window_start, window_end, profit FROM st
