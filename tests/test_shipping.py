"""UDFs ship by value: workers decode payloads even when they cannot import the package."""

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_decode_runs_from_another_directory(tmp_path):
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        from unfurl.functions import codec
        from unfurl.operators.payload import decompress_column
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.checkpoint.dir", {str(tmp_path / "ck")!r}).getOrCreate())
        df = spark.createDataFrame([(codec.gzip_text("héllo"),)], "gzip string")
        print("RESULT", decompress_column(df, "gzip", "text").collect()[0]["text"])
        spark.stop()
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True,
                         timeout=300)
    assert "RESULT héllo" in out.stdout, out.stderr[-2000:]
