-- Typed readings with a usable RSRP value and position; repeats kept.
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
)
SELECT * FROM clean
