"""Counts per player name and the report of their checks."""

from __future__ import annotations

from taxilake.jobs.players import check_player_counts, player_trip_counts


def test_counts_replace_the_stored_table_and_checks_report(spark, scratch):
    for names in (["Ann", "ann", "Ann"], ["Ann", "Ann ", "", None, None]):
        spark.createDataFrame([(n,) for n in names], "name string").write.mode("overwrite").parquet(f"{scratch}/players.parquet")
        counts = player_trip_counts(spark, scratch, f"{scratch}/counts")
        assert dict(map(tuple, counts.collect())) == {n: names.count(n) for n in names}
    report = {(r.check_name, r.column_name): (r.violations, r.passed) for r in check_player_counts(counts).collect()}
    assert report == {("not_null", "name"): (1, False), ("not_null", "player_count"): (0, True), ("positive", "player_count"): (0, True),
                      ("unique", "name"): (0, True), ("row_count_above_one", None): (0, True)}
