"""Streaming counts over arriving feed files."""

from unfurl.streaming import feeds

# Made-up envelopes; the first file ends its lines with a carriage return too.
RECORD = '{"cty":" Rome ","sent":"2026-01-02T03:04:05.000006Z","gzip":"!"}'


def test_each_line_is_parsed_and_each_payload_cleaned_once(spark):
    lines = spark.createDataFrame([(RECORD,)], "line string")
    plan = feeds.payload_status_counts(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("translate(") == 1
    assert plan.count("from_json(") == 1


def test_hourly_counts_parse_each_line_once(spark):
    lines = spark.createDataFrame([(RECORD,)], "line string")
    plan = feeds.realm_hourly_counts(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_a_large_file_is_counted_in_splits(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.jsonl").write_bytes(b"\r\n".join([RECORD.encode()] * 2000) + b"\r\n")
    (tmp_path / "in/b.jsonl").write_bytes(b"\n\n".join([RECORD.encode()] * 3) + b"\nno record")
    tasks, usual = [], spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        lines = feeds.line_stream(spark, str(tmp_path / "in"), numbered=False)
        lines.writeStream.foreachBatch(lambda batch, _: tasks.append(batch.rdd.getNumPartitions())).option(
            "checkpointLocation", str(tmp_path / "seen")
        ).trigger(availableNow=True).start().awaitTermination()
        counts = feeds.payload_status_counts(lines)
        feeds.run_aggregate_stream(spark, counts, str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert tasks[0] > 2
    found = feeds.latest_groups(spark, str(tmp_path / "out"), ["status"]).collect()
    assert [(r["status"], r["n"]) for r in found] == [("bad_base64", 2003)]
