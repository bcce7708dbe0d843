"""The command-line runner writes a job's result once and refuses to overwrite it."""

import os
import tempfile

import pytest

from moodlens.__main__ import main


def test_runner_writes_a_new_path(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "prior")
    main(["naive_bayes.class_prior", os.path.join(data_dir, "sf0.001"), "--out", out])
    row = spark.read.parquet(out).first()
    assert row["d_pos"] > 0 and row["d_neg"] > 0
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        main(["naive_bayes.class_prior", os.path.join(data_dir, "sf0.001"), "--out", out])
