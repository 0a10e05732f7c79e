"""Scanning a dump tree with file paths, and the hidden-name rule."""

import os


from viewtally.functions.lines import is_hidden_path


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_hidden_path_rule(spark):
    paths = ["a/b", "_a/b", "a/_b", "a/.b", ".a", "a_b/c.d", "a/b_", "x/y.z/w"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = {r.p: r.h for r in df.select("p", is_hidden_path("p").alias("h")).collect()}
    assert got == {"a/b": False, "_a/b": True, "a/_b": True, "a/.b": True, ".a": True,
                   "a_b/c.d": False, "a/b_": False, "x/y.z/w": False}
