"""Check that Bloom filter prefiltering gives exact results regardless of the false positive rate."""

import pytest

from tests.support import assert_rows_equal
from tillbook.operators import sieve


@pytest.mark.parametrize("slot_bits", [2, 18])
def test_split_is_exact_even_with_saturated_bloom_filter(spark, monkeypatch, slot_bits):
    monkeypatch.setattr(sieve, "_SLOT_BITS", slot_bits)
    df = spark.range(1500).selectExpr("id", "string(nullif(id % 1200, 0)) AS key")
    bloom_filter = sieve.BloomFilter(
        spark.range(0, 1200, 4).selectExpr("string(nullif(id, 0)) AS key")
    )
    matched_df, unmatched_df = bloom_filter.split(df)
    match_condition = "id % 4 = 0 AND key IS NOT NULL"
    assert_rows_equal(matched_df, df.filter(match_condition))
    assert_rows_equal(unmatched_df, df.filter(f"NOT ({match_condition})"))
    assert_rows_equal(bloom_filter.matching(df), df.filter(match_condition))
    assert (bloom_filter.candidates(df).count() > 400) == (slot_bits == 2)

    duplicate_candidates_df, unique_df = sieve.split_duplicate_candidates(df, "key")
    assert_rows_equal(duplicate_candidates_df.union(unique_df), df)
    assert unique_df.filter("id % 1200 < 300").isEmpty() and not unique_df.isEmpty()
