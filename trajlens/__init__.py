"""trajlens: mobility trajectories and their privacy, as Spark DataFrame jobs.

The package turns raw GPS logs and check-ins into points inside a city box,
resamples them into weekly trajectories per user, builds grid frequency maps,
prepares splits, encodings and padded sequences for modelling, generates
synthetic trajectories and measures how easily trajectories can be linked
back to their users.

Every public function takes and returns DataFrames (or plain parameters) and
chains with ``DataFrame.transform``; all heavy work runs as Spark joins,
aggregates and windows.
"""

__version__ = "0.1.0"
