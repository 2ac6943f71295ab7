"""Declared schemas of the raw inputs, as DDL strings.

Declaring a schema skips an inference pass over the data and makes a value that does not
fit visible instead of silently widening a column to STRING.
"""

CIRCUITS = (
    "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
    "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
)
RACES = (
    "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date STRING, "
    "time STRING, url STRING"
)
CONSTRUCTORS = "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
DRIVERS = (
    "driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob STRING, nationality STRING, url STRING"
)
RESULTS = (
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, "
    "laps INT, points DOUBLE, positionOrder INT, statusId INT, rank INT, fastestLap STRING, "
    "fastestLapSpeed STRING, fastestLapTime STRING, milliseconds STRING, positionText STRING, "
    "time STRING, position STRING"
)
PIT_STOPS = (
    "raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, milliseconds INT"
)
# Lap-time files have no header: columns bind by position in this order.
LAP_TIMES = (
    "raceId BIGINT, driverId BIGINT, lap INT, time STRING, position STRING, milliseconds INT"
)
QUALIFYING = (
    "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number STRING, "
    "position INT, q1 STRING, q2 STRING, q3 STRING"
)

# Message-queue envelope as dumped to JSON lines; key and value are base64 text.
ENVELOPE = "key STRING, offset BIGINT, partition BIGINT, timestamp BIGINT, topic STRING, value STRING"

ITEM = (
    "STRUCT<coupon: STRING, item_id: STRING, item_name: STRING, item_revenue_in_usd: DOUBLE, "
    "price_in_usd: DOUBLE, quantity: BIGINT>"
)
# Decoded event payload.
EVENT_PAYLOAD = (
    "device STRING, "
    "ecommerce STRUCT<purchase_revenue_in_usd: DOUBLE, total_item_quantity: BIGINT, unique_items: BIGINT>, "
    "event_name STRING, event_previous_timestamp BIGINT, event_timestamp BIGINT, "
    "geo STRUCT<city: STRING, state: STRING>, "
    f"items ARRAY<{ITEM}>, "
    "traffic_source STRING, user_first_touch_timestamp BIGINT, user_id STRING"
)

# Sales lines after typing; every field arrives as text.
SALES = (
    "order_id BIGINT, email STRING, transactions_timestamp BIGINT, total_item_quantity INT, "
    "purchase_revenue_in_usd DOUBLE, unique_items INT, items STRING"
)

USERS = "user_id STRING, user_first_touch_timestamp BIGINT, email STRING"

MEMBERS = "id BIGINT, first_name STRING, email STRING, sign_up_date DATE, status STRING"
