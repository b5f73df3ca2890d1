-- Each GPS reading with the user and type of its record.
SELECT f.rid, r.label, r.type, f.unix, f.lat, f.lon FROM sensor_fixes f JOIN sensor_records r ON f.rid = r.rid
