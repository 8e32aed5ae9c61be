"""Signal-coverage analytics on an H3 hexagonal grid, built on Spark.

Cleans handset signal readings, assigns them to H3 cells, joins them to nearby
towers, rolls them up into one feature row per cell, trains and serves a
boosted-tree signal model, and reports coverage and prediction error.
"""
