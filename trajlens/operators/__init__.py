"""DataFrame-to-DataFrame operators over points, trajectories, grids, sequences and models."""
