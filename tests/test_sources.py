"""Landed files read back as numbered lines and as a declared CSV table."""

from __future__ import annotations

import os
from collections import Counter

from kelvin.plans import landed
from kelvin.sources import files, tables
from tests.compare import data_dir


def test_text_lines_and_csv_table_round_trip(spark, scratch_dir):
    folder = data_dir("odd")
    rows = tables.file_lines(spark, folder).orderBy("file", "line_no").collect()
    texts: dict[str, list[str]] = {}
    for r in rows:
        texts.setdefault(r.file, []).append(r.value)
    for name, lines in texts.items():
        with open(os.path.join(scratch_dir, name.replace("/", "_")), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    read = files.text_lines(spark, scratch_dir)
    got = Counter((os.path.basename(r.file), r.line_no, r.value) for r in read.collect())
    want = Counter((r.file.replace("/", "_"), r.line_no, r.value) for r in rows)
    assert got == want
    table = files.csv_table(spark, read, "landed_sensor_csv")
    assert spark.sql("SELECT count(*) FROM landed_sensor_csv WHERE id = 'sensor_1'").first()[0] == \
        landed.csv_table_select_to_csv(spark, folder).count()
    assert table.columns == ["id", "timestamp", "temperature"]
