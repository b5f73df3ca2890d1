"""Readers of the raw mobility layouts and sinks for point, grid and prediction tables."""
