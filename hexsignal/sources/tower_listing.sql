-- Every tower, raw values unchanged, in ascending tower_id.
SELECT tower_id, tower_lat, tower_lon, tower_type, freq_band FROM tower_sites ORDER BY tower_id
