"""Delivered files land as they were written, by writers other than Spark."""

import csv
import json

from dataward.sources.landing import UNREADABLE, land_files

ODD = ["plain", " padded\t", "", None, "0070", 'say "hi"', "a,b;c", "back\\slash\\", "two\nlines", "ends\n", "cr\rhere", "crlf\r\nhere", "'", '"', '""', "\\N", "null", "İğş é 漢 🙂", "#x", ",", "x" * 100_000]


def land(spark, **folders):
    return land_files(spark, {k: str(v) for k, v in folders.items()}, {"n": "number", "v": "value"}).orderBy("source_format", "arrival_seq").collect()


def test_both_formats_land_alike(spark, tmp_path):
    (tmp_path / "csv").mkdir(), (tmp_path / "json").mkdir()
    for part in range(2):
        rows = list(enumerate(ODD))[part::2]
        with open(tmp_path / f"csv/{part}.csv", "w", newline="") as f:
            writer = csv.writer(f, lineterminator="\n", quoting=csv.QUOTE_NOTNULL)
            writer.writerows([("n", "v"), *rows])
        with open(tmp_path / f"json/{part}.json", "w") as f:
            f.writelines(json.dumps({"v": v, "n": n}, ensure_ascii=n % 3 == 0) + "\n" for n, v in rows)
    landed = land(spark, csv=tmp_path / "csv", json=tmp_path / "json")
    assert len({r.arrival_seq for r in landed}) == len(landed) == 2 * len(ODD) and not any(r[UNREADABLE] for r in landed)
    for form in ("csv", "json"):
        found = [r for r in landed if r.source_format == form]
        expected = [(str(n), v) for part in range(2) for n, v in list(enumerate(ODD))[part::2]]
        assert [(r.number, r.value) for r in found] == expected


def test_order_holds_in_files_read_in_stretches(spark, tmp_path):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        for name, rows in (("a", 900), ("b", 3), ("c", 400)):
            (tmp_path / f"{name}.json").write_text("".join(f'{{"n":{i},"v":"{name}"}}\n' for i in range(rows)))
        landed = land(spark, json=tmp_path)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.value, int(r.number)) for r in landed] == [(n, i) for n, rows in (("a", 900), ("b", 3), ("c", 400)) for i in range(rows)]


def test_records_that_do_not_fit_are_kept(spark, tmp_path):
    (tmp_path / "csv").mkdir(), (tmp_path / "json").mkdir()
    (tmp_path / "csv/a.csv").write_text("n,v\n1,a\n2\n3,c,surplus\n")
    (tmp_path / "json/a.json").write_text('{"n":1,"v":"a"}\n{"n":2,\n')
    landed = land(spark, csv=tmp_path / "csv", json=tmp_path / "json")
    assert [r[UNREADABLE] for r in landed if r.source_format == "csv"] == [None, "2", "3,c,surplus"]
    assert [r[UNREADABLE] for r in landed if r.source_format == "json"] == [None, '{"n":2,']
