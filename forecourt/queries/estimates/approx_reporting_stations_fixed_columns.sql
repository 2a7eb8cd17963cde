SELECT fueltype, lastupdated::DATE AS price_day, count(*) AS price_rows FROM stored_prices GROUP BY ALL
