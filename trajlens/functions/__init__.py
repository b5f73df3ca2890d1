"""Column expressions: time arithmetic, calendar fields, distances, boxes, geohash."""
