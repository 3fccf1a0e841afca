-- A pane at every 5th sale of a store and window, plus the remainder.
WITH v AS (SELECT seq, publish_ts, store_id, product_id, (sell_price - buy_rate) * pieces_sold AS profit, epoch_us(publish_ts) AS us, unix_timestamp
  FROM shop_sales
  WHERE store_location IN ('Bangalore', 'Mumbai')
    AND pieces_sold IS NOT NULL AND buy_rate IS NOT NULL AND sell_price IS NOT NULL),
r AS (SELECT store_id, us // 20000000 AS wi, profit,
             row_number() OVER (PARTITION BY store_id, us // 20000000 ORDER BY us, seq) AS rn FROM v)
SELECT store_id, make_timestamp(wi * 20000000) AS window_start, make_timestamp((wi + 1) * 20000000) AS window_end,
       CAST((rn - 1) // 5 AS INTEGER) AS pane_index,
       CASE WHEN count(*) = 5 THEN 'EARLY' ELSE 'ON_TIME' END AS timing,
       count(*) AS n_rows, CAST(sum(profit) AS BIGINT) AS profit
FROM r GROUP BY store_id, wi, (rn - 1) // 5
