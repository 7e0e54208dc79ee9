"""The name keys agree with the plain Python rules, whether computed in the JVM (ASCII) or in Python."""

import random
import string

from pyspark.sql import functions as F

from unfurl.functions import codec, udfs


def sample_strings(n=600, seed=7):
    rng = random.Random(seed)
    pool = string.printable + "\x1c\x1d\x1e\x1f\x0b\x0c" + "ßẞİıſK Éé漢😀  ｆｕｌｌ"
    out = ["", " ", "  House  of\tArvel ", "Straße", "\x0bKingdom \x1c"]
    for _ in range(n):
        k = rng.randint(0, 20)
        chars = string.printable + "\x1c\x1f" if rng.random() < 0.6 else pool
        out.append("".join(rng.choice(chars) for _ in range(k)))
    return out


def test_keys_match_python_rules(spark):
    vals = sample_strings()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)] + [(len(vals), None)], "i int, s string")
    rows = df.select(
        "i", "s",
        udfs.casefold(F.col("s")).alias("fold"), udfs.house_key(F.col("s")).alias("house"),
        udfs.name_key(F.col("s")).alias("name"), udfs.realm_key(F.col("s")).alias("realm"),
    ).collect()
    for r in rows:
        s = r["s"]
        if s is None:
            assert (r["fold"], r["house"], r["name"], r["realm"]) == (None, None, None, None)
            continue
        assert (r["fold"], r["house"], r["name"], r["realm"]) == (
            codec.fold(s), codec.house_key(s), codec.name_key(s), codec.realm_key(s)), repr(s)
