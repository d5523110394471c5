"""Tests for holdout accuracy and data leakage in the model studies."""

import numpy as np
import pytest
from rationcast.operators.splits import holdout_split
from rationcast.queries import models


def test_current_row_features_inflate_holdout_r2(spark, sample_dir):
    current_row, past_only = sorted(
        models.compare_history_modes(spark, sample_dir).collect()
    )
    assert (current_row.history_mode, past_only.history_mode) == (
        "current_row",
        "past_only",
    )
    assert current_row.r2_all_rows > past_only.r2_all_rows > 0.3
    assert current_row[-3:] == past_only[-3:]
