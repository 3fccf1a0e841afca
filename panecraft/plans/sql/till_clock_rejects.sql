-- Valid sales whose till clock is absent or outside the years 1 to 9999.
SELECT seq, publish_ts, store_id, unix_timestamp, CAST((sell_price - buy_rate) * pieces_sold AS BIGINT) AS profit,
       CASE WHEN unix_timestamp IS NULL THEN 'no_clock' ELSE 'clock_out_of_range' END AS reason
FROM shop_sales
WHERE store_location IN ('Bangalore', 'Mumbai') AND pieces_sold IS NOT NULL AND buy_rate IS NOT NULL AND sell_price IS NOT NULL
  AND (unix_timestamp IS NULL OR unix_timestamp < -62135596800 OR unix_timestamp > 253402300799)
