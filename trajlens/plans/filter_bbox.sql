-- Phone-log readings inside the lakeside box, edges inclusive.
SELECT f.rid, f.unix, f.lon, f.lat FROM sensor_fixes f, city_boxes b
WHERE b.name = 'lakeside' AND f.lat BETWEEN b.south AND b.north AND f.lon BETWEEN b.west AND b.east
