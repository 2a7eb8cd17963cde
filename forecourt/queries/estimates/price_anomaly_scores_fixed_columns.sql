SELECT seq, stationcode, fueltype, price, lastupdated FROM feed_prices
