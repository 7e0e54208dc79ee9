"""Line numbering of JSON-lines files that Spark reads as several splits."""

import json

from unfurl.sources.lines import numbered_lines


def test_numbering_across_splits(spark, tmp_path):
    src = tmp_path / "in" / "day"
    src.mkdir(parents=True)
    expected = {}
    for f in range(3):
        lines = [json.dumps({"i": i, "pad": "x" * (i % 17)}) for i in range(400 + f * 37)]
        lines[5] = ""
        (src / f"f{f}.jsonl").write_text("\n".join(lines) + "\n")
        for n, line in enumerate(lines, start=1):
            expected[(f"day/f{f}.jsonl", n)] = line
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        raw = spark.read.option("recursiveFileLookup", "true").text(str(tmp_path / "in"))
        assert raw.rdd.getNumPartitions() > 3
        df = numbered_lines(spark, str(tmp_path / "in"))
        got = {(r["file_name"], r["line_no"]): r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected
