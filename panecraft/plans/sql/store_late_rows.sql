-- Sales per store and event-time window that were on time, late but admitted, and dropped.
WITH v AS (SELECT seq, store_id, (sell_price - buy_rate) * pieces_sold AS profit, epoch_us(publish_ts) AS pus,
         unix_timestamp * 1000000 AS ev
  FROM shop_sales
  WHERE store_location IN ('Bangalore', 'Mumbai') AND pieces_sold IS NOT NULL AND buy_rate IS NOT NULL
    AND sell_price IS NOT NULL AND unix_timestamp IS NOT NULL),
a AS (SELECT *, dense_rank() OVER (ORDER BY pus, seq) AS k FROM v),
m AS (SELECT *, max(ev) OVER (ORDER BY k RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
             ev // 20000000 AS wi FROM a),
c AS (SELECT *, coalesce(wm >= (wi + 1) * 20000000, false) AS late,
             coalesce(wm >= (wi + 1) * 20000000 + 60000000, false) AS dropped FROM m)
SELECT store_id, make_timestamp(wi * 20000000) AS window_start, make_timestamp((wi + 1) * 20000000) AS window_end,
       count(*) FILTER (WHERE NOT late) AS n_on_time,
       count(*) FILTER (WHERE late AND NOT dropped) AS n_late_admitted,
       count(*) FILTER (WHERE dropped) AS n_dropped
FROM c GROUP BY store_id, wi
