-- GPS readings with their users, no box and no duplicate removal.
SELECT r.label AS UID, make_timestamp(f.unix * 1000000) AS DateTime, f.lat AS Latitude, f.lon AS Longitude
FROM sensor_fixes f JOIN sensor_records r ON f.rid = r.rid AND r.type = 'gps'
