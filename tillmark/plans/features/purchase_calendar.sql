SELECT purchase_id,
       year(placed_ts)::INTEGER AS placed_year,
       quarter(placed_ts)::INTEGER AS placed_quarter,
       isoyear(placed_ts)::INTEGER AS iso_year,
       week(placed_ts)::INTEGER AS iso_week,
       isodow(placed_ts)::INTEGER AS iso_weekday,
       date_trunc('week', placed_ts)::DATE AS week_start,
       last_day(placed_ts) AS month_end,
       delivered_ts::DATE - placed_ts::DATE AS delivery_days,
       (epoch_us(delivered_ts) - epoch_us(placed_ts)) // 3600000000 AS delivery_hours
FROM purchases
