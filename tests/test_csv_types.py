"""Types inferred from CSV files hold for every row."""

from __future__ import annotations

from taxilake.sources.files import scan_csv_by_content


def test_a_late_value_widens_the_type(spark, tmp_path):
    lines = ["n,late,text,time,none,big"] + [f"{i},{i},{i},2024-01-01 00:00:00,," for i in range(1500)]
    lines += ["7,2.5,x1,2024-01-02 10:00:00,,9223372036854775808"]
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n")
    df, ddl = scan_csv_by_content(spark, str(tmp_path / "a.csv"))
    assert ddl == "n BIGINT, late DOUBLE, text STRING, time TIMESTAMP_NTZ, none STRING, big DOUBLE"
    assert df.count() == 1501 and df.where("late = 2.5 and text = 'x1'").count() == 1
