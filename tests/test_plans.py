"""Plan shape: filters reach the scan, no Python outside inference, no single-partition window over points."""

from tests.jobs import job


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_box_filter_is_pushed_into_the_scan(spark, sf_small):
    plan = _plan(job("grid_assign")(spark, sf_small))
    assert "PushedFilters: [IsNotNull(label), IsNotNull(lat), IsNotNull(lon), GreaterThanOrEqual(lat" in plan


def test_no_python_and_no_single_partition_window(spark, sf_small):
    for name in ("build_trajectories", "cell_transitions", "trajectory_distance_summary", "ingest_all_sources",
                 "join_region", "user_home_cells", "ingest_sensor_log"):
        df = job(name)(spark, sf_small)
        df.collect()
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # Only the table of per-partition key counts (one row per partition) may be gathered.
                assert any("keys=[_part" in x for x in lines[i + 1:i + 3]), (name, line)
