WITH sales AS (
    SELECT DISTINCT seq, store_id, lower(regexp_replace(store_location, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS place,
           coalesce(store_location IN ('Bangalore', 'Mumbai'), false) AS caught, (sell_price - buy_rate) * pieces_sold AS profit
    FROM shop_sales
    WHERE store_id IS NOT NULL AND pieces_sold IS NOT NULL AND buy_rate IS NOT NULL AND sell_price IS NOT NULL
), places AS (
    SELECT store_id, place, row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, place) AS position
    FROM sales WHERE place <> '' GROUP BY store_id, place
)
SELECT store_id, CASE city.place WHEN 'mumbai' THEN 'Mumbai' ELSE 'Bangalore' END AS city,
       count(*) FILTER (caught) AS n_caught, CAST(coalesce(sum(profit) FILTER (caught), 0) AS BIGINT) AS profit_caught,
       count(*) FILTER (NOT caught) AS n_missed, CAST(coalesce(sum(profit) FILTER (NOT caught), 0) AS BIGINT) AS profit_missed
FROM sales JOIN (SELECT store_id, place FROM places WHERE position = 1 AND place IN ('mumbai', 'bangalore')) AS city USING (store_id)
GROUP BY store_id, city.place
