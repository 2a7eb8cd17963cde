SELECT seq, fueltype, price, strftime(lastupdated, '%d/%m/%Y %H:%M:%S') AS lastupdated, s.*
FROM feed_prices JOIN store_stations s ON stationcode = code
