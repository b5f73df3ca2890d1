"""Every job that has a reference SQL statement returns exactly its rows."""

import pytest

from tests.jobs import job
from tests.support import assert_same_rows, duck
from trajlens.plans import reference_sql, reference_sql_names

# Jobs on the train/test split need users with ten trajectories, which the
# smallest tables do not have; they are compared on the next scale.
ON_SPLIT = {"split_trajectories", "filter_min_trajectories", "train_valid_test_split", "random_holdout",
            "length_quantile", "ordinal_encode", "one_hot_encode", "encode_labels", "normalize_coords",
            "denormalize_coords", "pad_sequences", "synth_fit"}
NAMES = [n for n in reference_sql_names() if n not in ON_SPLIT]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_small(spark, sf_small, name):
    ref = duck(sf_small).execute(reference_sql(name)).df()
    assert_same_rows(job(name)(spark, sf_small), ref)
