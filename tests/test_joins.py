"""The size-checked join gives the same rows on both of its paths."""

from __future__ import annotations

from tabclass.functions.joins import join_small


def test_broadcast_and_salted_paths_agree(spark):
    # one key holds most rows; key 9 has no partner on the small side
    big = spark.createDataFrame([(0 if i % 10 else i % 7, i) for i in range(3000)] + [(9, -1)], "k int, v int")
    small = spark.createDataFrame([(k, f"s{k}") for k in range(7)], "k int, name string")
    plain = sorted(big.join(small, ["k"], "left").collect())
    via_broadcast = sorted(join_small(big, small, ["k"], "left").collect())
    via_salt = sorted(join_small(big, small, ["k"], "left", max_bytes=0, buckets=5).collect())
    assert plain == via_broadcast == via_salt
    assert len(via_salt) == 3001
