SELECT code, latitude, longitude FROM placed_stations
