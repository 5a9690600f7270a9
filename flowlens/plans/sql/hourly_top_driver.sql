-- The driver with the largest hourly tip total, ties to the lowest id.
WITH tips AS (
  SELECT to_timestamp(floor(epoch_us(start_time) / 3600000000) * 3600 + 3600) AS window_end, driver_id,
         sum(CAST(tip AS DOUBLE)) AS tips
  FROM ride_fares GROUP BY ALL
)
SELECT window_end, arg_min(driver_id, (tips IS NULL, -tips, driver_id)) AS driver_id,
       arg_min(tips, (tips IS NULL, -tips, driver_id)) AS tips
FROM tips GROUP BY window_end
