"""The scratch area falls back to a private folder only when no checkpoint folder is configured."""

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_checkpoint_root_when_unset(tmp_path):
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        from unfurl.session import checkpoint_root
        spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
        root = checkpoint_root(spark)
        assert spark.sparkContext.getCheckpointDir() is not None
        assert checkpoint_root(spark).startswith(root) or root in spark.sparkContext.getCheckpointDir()
        spark.range(3).checkpoint().count()
        print("OK")
        spark.stop()
    """)
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path))
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True,
                         timeout=300)
    assert "OK" in out.stdout, out.stderr[-2000:]


def test_checkpoint_root_uses_the_session_setting(spark):
    from unfurl.session import checkpoint_root

    assert checkpoint_root(spark).rstrip("/") == spark.conf.get("spark.checkpoint.dir").rstrip("/")
