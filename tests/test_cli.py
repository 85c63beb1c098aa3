"""The command-line runner writes a job's result as Parquet."""

import os

from reviewlake.__main__ import main


def test_cli_writes_result(spark, small_tables, out_dir):
    target = os.path.join(out_dir, "top")
    main(["top_rated_top_k", small_tables, "--out", target, "--param", "k=4"])
    rows = spark.read.parquet(target).collect()
    assert sorted(r.position for r in rows) == [1, 2, 3, 4]
