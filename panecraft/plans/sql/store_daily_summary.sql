-- Daily per-store sales, pieces, profit and loss-making sales.
WITH s AS (SELECT *, CAST(publish_ts AT TIME ZONE 'UTC' AS DATE) AS day, (sell_price - buy_rate) * pieces_sold AS profit
  FROM shop_sales WHERE pieces_sold IS NOT NULL AND buy_rate IS NOT NULL AND sell_price IS NOT NULL)
SELECT store_id, day, count(*) AS n_sales, CAST(sum(pieces_sold) AS BIGINT) AS pieces,
       CAST(sum(profit) AS BIGINT) AS profit, count(*) FILTER (WHERE profit < 0) AS n_losses
FROM s GROUP BY store_id, day
