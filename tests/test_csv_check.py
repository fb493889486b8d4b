"""The CSV round-trip check compares every row, not the first ones."""

from __future__ import annotations

import pytest

from adcredit.sources.sinks import CsvRoundTripError, check_csv, export_csv


def test_one_damaged_line_deep_in_an_export_is_found(spark, scratch):
    rows = spark.range(0, 5000, 1, 3).selectExpr("id", "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE concat('a, \"', id) END AS tag")
    folder = scratch / "csv_check"
    export_csv(rows, str(folder))
    check_csv(str(folder), rows, rows.schema)
    part = sorted(folder.glob("part-*.csv"))[-1]
    lines = part.read_text(encoding="utf-8").splitlines(keepends=True)
    at = next(i for i in range(900, len(lines)) if "a, " in lines[i])
    lines[at] = lines[at].replace("a, ", "b, ")
    part.write_text("".join(lines), encoding="utf-8")
    # The checksum file belongs to the undamaged text.
    (folder / f".{part.name}.crc").unlink()
    with pytest.raises(CsvRoundTripError):
        check_csv(str(folder), rows, rows.schema)
