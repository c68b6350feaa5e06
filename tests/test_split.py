"""Test the train/validation split."""

import hashlib

import pytest

from riskglass.operators.records import with_split


def hash_to_unit_interval(key: int) -> float:
    return int(hashlib.md5(f"12345:{key}".encode()).hexdigest()[:8], 16) / 2**32


@pytest.mark.parametrize(
    "share",
    [0.0, 0.01, 0.7, 1.0, hash_to_unit_interval(7), hash_to_unit_interval(7) + 2**-40],
)
def test_split_matches_md5_hash_without_base_conversion(spark, capsys, share):
    split_df = with_split(
        spark.range(-1, 300).selectExpr("nullif(id, -1) AS id"), train_share=share
    )
    expected = {
        key: "train" if hash_to_unit_interval(key) < share else "valid"
        for key in range(300)
    }
    assert dict(split_df.collect()) == expected | {None: "valid"}
    split_df.explain()
    assert "conv(" not in capsys.readouterr().out
