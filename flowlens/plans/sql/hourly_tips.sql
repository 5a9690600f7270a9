-- Tip total per driver and hour.
WITH tips AS (
  SELECT to_timestamp(floor(epoch_us(start_time) / 3600000000) * 3600 + 3600) AS window_end, driver_id,
         sum(CAST(tip AS DOUBLE)) AS tips
  FROM ride_fares GROUP BY ALL
) SELECT * FROM tips
