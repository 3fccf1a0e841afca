-- Event-time store profit over 30-second windows every 10 seconds; a sale is dropped from a window
-- when the watermark (running maximum over earlier arrivals) has passed that window's end.
WITH v AS (SELECT seq, store_id, (sell_price - buy_rate) * pieces_sold AS profit, epoch_us(publish_ts) AS pus,
         unix_timestamp * 1000000 AS ev
  FROM shop_sales
  WHERE store_location IN ('Bangalore', 'Mumbai') AND pieces_sold IS NOT NULL AND buy_rate IS NOT NULL
    AND sell_price IS NOT NULL AND unix_timestamp IS NOT NULL),
a AS (SELECT *, dense_rank() OVER (ORDER BY pus, seq) AS k FROM v),
m AS (SELECT *, max(ev) OVER (ORDER BY k RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM a),
x AS (SELECT m.*, ev // 10000000 - o AS wi FROM m CROSS JOIN range(3) t(o)),
c AS (SELECT *, coalesce(wm >= wi * 10000000 + 30000000, false) AS late FROM x)
SELECT store_id, make_timestamp(wi * 10000000) AS window_start, make_timestamp(wi * 10000000 + 30000000) AS window_end,
       count(*) AS n_rows, CAST(sum(profit) AS BIGINT) AS profit
FROM c WHERE NOT late GROUP BY store_id, wi
