"""Command line: ``python -m unfurl.cli <source-dir> <dest-dir> <json|parquet|test> [--lenient]``.

Arguments are checked before any Spark work; a usage error exits with
status 2. The Spark session comes from ``spark-submit`` (or a local
default when run directly).
"""

from __future__ import annotations

import argparse
import sys

from unfurl.job import UsageError, extract_job, normalise_mode


def parse_args(argv):
    p = argparse.ArgumentParser(prog="unfurl", description="Expand compressed JSON payloads in envelope files.")
    p.add_argument("source", help="folder of JSON-lines envelope files")
    p.add_argument("dest", help="folder to write extracted-<mode> into")
    p.add_argument("mode", help="json, parquet or test (any case)")
    p.add_argument("--lenient", action="store_true", help="null bad payloads and quarantine malformed lines")
    p.add_argument("--payload-column", default="gzip")
    p.add_argument("--payload-schema", default=None, help="DDL of the payload; skips inference")
    p.add_argument("--max-bytes", type=int, default=None, help="treat payloads inflating beyond this as undecodable")
    args = p.parse_args(argv)
    try:
        args.mode = normalise_mode(args.mode)
    except UsageError as e:
        p.error(str(e))
    return args


def main(argv=None, spark=None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName("unfurl-extract").getOrCreate()
    extract_job(
        spark, args.source, args.dest, args.mode,
        policy="lenient" if args.lenient else "strict",
        payload_column=args.payload_column, payload_schema=args.payload_schema, max_bytes=args.max_bytes,
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())
