"""Reading-level jobs: clean and type raw uploads, trace rejects, collapse
repeated readings, and derive the per-reading codes and time parts.

A reading's identity is its position and time, ``(latitude, longitude,
timestamp)``; a NULL timestamp is a value like any other for grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_KEY = ["latitude", "longitude", "timestamp"]

CLEAN_COLUMNS = [
    "latitude", "longitude", "timestamp", "rsrp", "wifi_rssi",
    "network_type", "connectivity_type", "cell_type", "service_state",
]

RAW_RSRP = "ED_ENVIRONMENT_TELEPHONY_PRIMARYCELL_CELLSIGNALSTRENGTH_RSRP"

# Raw upload column -> cleaned name, for the columns the feature build uses.
RAW_TO_CLEAN = {
    "LATITUDE": "latitude",
    "LONGITUDE": "longitude",
    "ED_TIMESTAMP": "timestamp",
    RAW_RSRP: "rsrp",
    "ED_ENVIRONMENT_NET_CONNECTEDWIFISTATUS_RSSILEVEL": "wifi_rssi",
    "ED_ENVIRONMENT_TELEPHONY_NETWORKTYPE": "network_type",
    "ED_ENVIRONMENT_NET_CONNECTIVITYTYPE": "connectivity_type",
    "ED_ENVIRONMENT_TELEPHONY_PRIMARYCELL_CELLTYPE": "cell_type",
    "ED_ENVIRONMENT_TELEPHONY_SERVICESTATE": "service_state",
}

RSRP_RANGE_DBM = (-140.0, -44.0)

# Fixed category codes: network type, nearest tower type, nearest tower band.
NETWORK_TYPE_CODES = {
    "NETWORK_TYPE_LTE": 0,
    "NETWORK_TYPE_NR": 1,
    "NETWORK_TYPE_UMTS": 2,
    "NETWORK_TYPE_HSPAP": 3,
    "NETWORK_TYPE_HSPA": 4,
}
TOWER_TYPE_CODES = {"macro": 0, "small_cell": 1}
FREQ_BAND_CODES = {"n71": 0, "B66": 1, "n41": 2, "B2": 3}
UNKNOWN_CODE = -1

_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parsed_rsrp(raw: Column) -> Column:
    """RSRP in dBm from its upload text; NULL unless a finite decimal in range."""
    text = strip_space(raw)
    value = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    lo, hi = RSRP_RANGE_DBM
    return F.when((value >= lo) & (value <= hi), value)


def valid_position(lat: Column, lon: Column) -> Column:
    finite = ~F.isnan(lat) & ~F.isnan(lon)
    return (lat.isNotNull() & lon.isNotNull() & finite
            & (lat >= -90) & (lat <= 90) & (lon >= -180) & (lon <= 180))


def clean_readings(raw: DataFrame) -> DataFrame:
    """Typed readings with a usable signal value and position; one row per kept
    upload row, repeats kept.  A malformed value drops its row, never the job."""
    rsrp = parsed_rsrp(F.col(RAW_RSRP))
    out = raw.select(
        *[F.col(src).alias(dst) if dst != "rsrp" else rsrp.alias("rsrp")
          for src, dst in RAW_TO_CLEAN.items()])
    return out.where(F.col("rsrp").isNotNull()
                     & valid_position(F.col("latitude"), F.col("longitude")))


def reading_devices(raw: DataFrame) -> DataFrame:
    """(latitude, longitude, device) of every upload row that cleaning keeps, each once."""
    kept = raw.where(parsed_rsrp(F.col(RAW_RSRP)).isNotNull() & valid_position(F.col("LATITUDE"), F.col("LONGITUDE")))
    return kept.select(F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"),
                       F.col("ED_DEVICE_ID").alias("device")).distinct()


def device_readings(raw: DataFrame) -> DataFrame:
    """One row per device, position and time that cleaning keeps, with the lowest of its signals."""
    rsrp = parsed_rsrp(F.col(RAW_RSRP))
    kept = raw.where(rsrp.isNotNull() & valid_position(F.col("LATITUDE"), F.col("LONGITUDE")))
    return kept.groupBy(F.col("ED_DEVICE_ID").alias("device"), F.col("LATITUDE").alias("latitude"),
                        F.col("LONGITUDE").alias("longitude"), F.col("ED_TIMESTAMP").alias("timestamp")).agg(F.min(rsrp).alias("rsrp"))


def rejected_readings(raw: DataFrame) -> DataFrame:
    """Upload rows that cleaning drops, with the reason ('rsrp' first, then
    'position'), so bad uploads can be traced to their devices."""
    bad_rsrp = parsed_rsrp(F.col(RAW_RSRP)).isNull()
    bad_pos = ~F.coalesce(valid_position(F.col("LATITUDE"), F.col("LONGITUDE")), F.lit(False))
    return raw.where(bad_rsrp | bad_pos).select(
        "ED_DEVICE_ID", "LATITUDE", "LONGITUDE", "ED_TIMESTAMP", "ED_UPLOADED_AT",
        F.col(RAW_RSRP).alias("rsrp_text"),
        F.when(bad_rsrp, "rsrp").otherwise("position").alias("reason"),
    )


SURVIVOR_ORDER = ["rsrp", "wifi_rssi", "network_type", "connectivity_type", "cell_type", "service_state"]


def survivor_rank(cols=SURVIVOR_ORDER) -> Column:
    """Struct ordering rows by the given columns ascending with NULLs last."""
    fields = []
    for c in cols:
        fields += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return F.struct(*fields)


def dedupe_readings(clean: DataFrame, keys=READING_KEY) -> DataFrame:
    """One reading per distinct position and time.

    The survivor is the smallest row by rsrp, then Wi-Fi, network, connectivity,
    cell type and service state, NULLs last.  It is an aggregate, so repeated
    rows combine map-side before the shuffle and a hot key never reaches one
    task whole.
    """
    rest = [c for c in clean.columns if c not in keys]
    order = [c for c in SURVIVOR_ORDER if c in rest] + [c for c in rest if c not in SURVIVOR_ORDER]
    best = F.min(F.struct(survivor_rank(order).alias("rank"),
                          *[F.col(c) for c in rest])).alias("best")
    return (clean.groupBy(*keys).agg(best)
            .select(*[F.col(k) for k in keys], *[F.col(f"best.{c}").alias(c) for c in rest])
            .select(*clean.columns))


def code_of(c: Column, codes: dict, unknown: int = UNKNOWN_CODE) -> Column:
    """Fixed integer code of an exact, case-sensitive label; NULL or unlisted -> unknown."""
    expr = F.lit(unknown)
    for label, code in reversed(list(codes.items())):
        expr = F.when(c == F.lit(label), F.lit(code)).otherwise(expr)
    return expr.cast("int")


def label_of(c: Column, labels: dict, unknown: str = "Unknown") -> Column:
    """Display label of a code; any other code or NULL -> unknown."""
    expr = F.lit(unknown)
    for code, label in reversed(list(labels.items())):
        expr = F.when(c == F.lit(code), F.lit(label)).otherwise(expr)
    return expr


def time_parts(ts: Column):
    """Hour 0-23 and weekday 1 (Sunday) to 7 (Saturday) in UTC, whatever the
    session time zone; NULL for a NULL time."""
    micros = F.unix_micros(ts)
    hour = F.pmod(F.floor(micros / 3_600_000_000), F.lit(24)).cast("int")
    days = F.floor(micros / 86_400_000_000)
    weekday = (F.pmod(days + 4, F.lit(7)) + 1).cast("int")  # 1970-01-01 was a Thursday
    return hour, weekday


def reading_time_features(readings: DataFrame, keys=READING_KEY) -> DataFrame:
    hour, weekday = time_parts(F.col("timestamp"))
    return readings.select(*keys, hour.alias("hour_of_day"), weekday.alias("day_of_week"))


def fill_reading_defaults(df: DataFrame, wifi_default: float = 0.0, count_default: int = 0,
                          keys=READING_KEY) -> DataFrame:
    """Missing Wi-Fi level and missing tower count replaced by their defaults."""
    return df.select(
        *keys,
        F.coalesce(F.col("wifi_rssi"), F.lit(float(wifi_default))).alias("wifi_rssi_filled"),
        F.coalesce(F.col("tower_count_within_500m"), F.lit(count_default)).cast("long")
        .alias("tower_count_within_500m"),
    )


def model_inputs(with_towers: DataFrame, keys=READING_KEY) -> DataFrame:
    """What the cell roll-up reads, from readings with their cell and tower columns."""
    hour, weekday = time_parts(F.col("timestamp"))
    return with_towers.select(
        *keys, "rsrp", "h3_index", "distance_to_nearest_tower", "tower_count_within_500m",
        code_of(F.col("network_type"), NETWORK_TYPE_CODES).alias("network_type_enc"),
        code_of(F.col("nearest_tower_type"), TOWER_TYPE_CODES).alias("nearest_tower_type_enc"),
        code_of(F.col("nearest_tower_freq_band"), FREQ_BAND_CODES).alias("nearest_tower_freq_band_enc"),
        hour.alias("hour_of_day"), weekday.alias("day_of_week"),
        F.coalesce("wifi_rssi", F.lit(0.0)).alias("wifi_rssi_filled"), "nearest_tower_id")
