WITH sales AS (
    SELECT DISTINCT * FROM shop_sales WHERE product_id IS NOT NULL AND sell_price IS NOT NULL
), usual AS (
    SELECT product_id, quantile_disc(sell_price, 0.5) AS usual_price FROM sales GROUP BY product_id
)
SELECT seq, publish_ts, store_id, product_id, sell_price, usual_price,
       (sell_price - usual_price) * pieces_sold AS profit_effect
FROM sales JOIN usual USING (product_id)
WHERE usual_price > 0 AND sell_price > 10 * usual_price
