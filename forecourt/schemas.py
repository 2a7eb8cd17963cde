"""Declared schemas of the input tables, and the column groups that the jobs share."""

FUELS = "fuel string, name string, main_component string"
COMPANIES = "company string, founded int, hq_country string, source string"
STATIONS = "service_station_no bigint, brand string, suburb string, latitude double, longitude double"
OBSERVATIONS = "observation_no bigint, service_station_no bigint, price_date string, price_time string"
PRICES = "observation bigint, fuel_code string, price double"

SNAPSHOTS = "snapshot_id bigint, fetched_at timestamp_ntz, body string"
MESSAGES = "seq bigint, topic string, received_at timestamp_ntz, payload string"
STORED_STATIONS = (
    "code string, stationid string, brandid string, brand string, name string, address string, "
    "latitude double, longitude double"
)
STORED_PRICES = "price_id bigint, stationcode string, fueltype string, price double, lastupdated timestamp_ntz"

TABLES = {
    "fuels": FUELS,
    "companies": COMPANIES,
    "stations": STATIONS,
    "observations": OBSERVATIONS,
    "prices": PRICES,
    "snapshots": SNAPSHOTS,
    "feed_messages": MESSAGES,
    "relay_messages": MESSAGES,
    "stored_stations": STORED_STATIONS,
    "stored_prices": STORED_PRICES,
}

COORDINATES = ["latitude", "longitude"]
STATION_TEXT_COLUMNS = ["code", "stationid", "brandid", "brand", "name", "address"]
STATION_COLUMNS = [*STATION_TEXT_COLUMNS, *COORDINATES]
PRICE_COLUMNS = ["stationcode", "fueltype", "price", "lastupdated"]
COMBINED_COLUMNS = ["fueltype", "price", "lastupdated", *STATION_COLUMNS]

# A series is the price history of one fuel at one station; the store holds one price per series and timestamp.
SERIES_KEY = ["stationcode", "fueltype"]
PRICE_KEY = [*SERIES_KEY, "lastupdated"]
COMBINED_KEY = ["code", "fueltype", "lastupdated"]
