"""Find a job function of the plans package by its name."""

from trajlens.plans import files, grid, measures, modelling, points, privacy, rejects, sensor_log, streams, trajectories

MODULES = (points, trajectories, grid, measures, modelling, sensor_log, files, privacy, rejects, streams)


def job(name: str):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
