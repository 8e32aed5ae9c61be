-- The nearest tower of each deduplicated reading, any distance; NULLs when there are no towers.
WITH raw AS (
    SELECT *,
           trim(ED_ENVIRONMENT_TELEPHONY_PRIMARYCELL_CELLSIGNALSTRENGTH_RSRP,
                ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS rsrp_text
    FROM signal_points
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(rsrp_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(rsrp_text AS DOUBLE) END AS rsrp_value
    FROM raw
), checked AS (
    SELECT *,
           coalesce(rsrp_value BETWEEN -140 AND -44, false) AS rsrp_ok,
           coalesce(LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL
                    AND NOT isnan(LATITUDE) AND NOT isnan(LONGITUDE)
                    AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180, false) AS position_ok
    FROM typed
), clean AS (
    SELECT LATITUDE AS latitude, LONGITUDE AS longitude, ED_TIMESTAMP AS "timestamp",
           rsrp_value AS rsrp,
           ED_ENVIRONMENT_NET_CONNECTEDWIFISTATUS_RSSILEVEL AS wifi_rssi,
           ED_ENVIRONMENT_TELEPHONY_NETWORKTYPE AS network_type,
           ED_ENVIRONMENT_NET_CONNECTIVITYTYPE AS connectivity_type,
           ED_ENVIRONMENT_TELEPHONY_PRIMARYCELL_CELLTYPE AS cell_type,
           ED_ENVIRONMENT_TELEPHONY_SERVICESTATE AS service_state
    FROM checked
    WHERE rsrp_ok AND position_ok
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY latitude, longitude, "timestamp"
        ORDER BY rsrp ASC NULLS LAST, wifi_rssi ASC NULLS LAST, network_type ASC NULLS LAST,
                 connectivity_type ASC NULLS LAST, cell_type ASC NULLS LAST, service_state ASC NULLS LAST) AS rn
    FROM clean
), deduped AS (
    SELECT latitude, longitude, "timestamp", rsrp, wifi_rssi, network_type, connectivity_type,
           cell_type, service_state
    FROM ranked WHERE rn = 1
), pairs AS (
    SELECT d.latitude, d.longitude, d."timestamp", t.tower_id, t.tower_type, t.freq_band,
           2 * 6371000.0 * asin(least(1.0, sqrt(
               pow(sin(radians(t.tower_lat - d.latitude) / 2), 2)
               + cos(radians(d.latitude)) * cos(radians(t.tower_lat))
                 * pow(sin(radians(t.tower_lon - d.longitude) / 2), 2)))) AS distance_m
    FROM deduped d CROSS JOIN tower_sites t
), ranked_pairs AS (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude, "timestamp"
                                 ORDER BY distance_m, tower_id) AS rank
    FROM pairs
)
SELECT d.latitude, d.longitude, d."timestamp", r.tower_id AS nearest_tower_id,
       r.distance_m AS distance_to_nearest_tower, r.tower_type AS nearest_tower_type,
       r.freq_band AS nearest_tower_freq_band
FROM deduped d
LEFT JOIN (SELECT * FROM ranked_pairs WHERE rank = 1) r
  ON r.latitude = d.latitude AND r.longitude = d.longitude AND r."timestamp" IS NOT DISTINCT FROM d."timestamp"
