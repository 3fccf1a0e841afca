-- Daily sales, pieces and profit per product category.
WITH s AS (SELECT *, CAST(publish_ts AT TIME ZONE 'UTC' AS DATE) AS day, (sell_price - buy_rate) * pieces_sold AS profit
  FROM shop_sales WHERE pieces_sold IS NOT NULL AND buy_rate IS NOT NULL AND sell_price IS NOT NULL)
SELECT day, product_category, count(*) AS n_sales, CAST(sum(pieces_sold) AS BIGINT) AS pieces,
       CAST(sum(profit) AS BIGINT) AS profit
FROM s GROUP BY day, product_category
