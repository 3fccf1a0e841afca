-- Store 20 s profit as tuple-text messages.
SELECT store_id, window_start, window_end,
       encode(CASE WHEN store_id IS NULL THEN '(None, ' || profit || ')'
                   WHEN contains(store_id, '''') AND NOT contains(store_id, '"') THEN '("' || store_id || '", ' || profit || ')'
                   ELSE '(''' || store_id || ''', ' || profit || ')' END) AS value
FROM (WITH v AS (SELECT seq, publish_ts, store_id, product_id, (sell_price - buy_rate) * pieces_sold AS profit, epoch_us(publish_ts) AS us, unix_timestamp
  FROM shop_sales
  WHERE store_location IN ('Bangalore', 'Mumbai')
    AND pieces_sold IS NOT NULL AND buy_rate IS NOT NULL AND sell_price IS NOT NULL)
SELECT store_id, make_timestamp(wi * 20000000) AS window_start, make_timestamp((wi + 1) * 20000000) AS window_end,
       CAST(sum(profit) AS BIGINT) AS profit
FROM (SELECT *, us // 20000000 AS wi FROM v) GROUP BY store_id, wi) t
