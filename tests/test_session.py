"""Scratch locations come from the session's checkpoint folder."""

from __future__ import annotations

from skein.session import checkpoint_root, path_exists, scratch_path


def test_scratch_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")
    assert not path_exists(spark, a)


def test_command_line_runner_writes_and_prints(spark, small_root, tmp_path, capsys):
    from skein.__main__ import main

    out = str(tmp_path / "report")
    main(["catalogue.genres_per_publisher", small_root, "--output", out], spark=spark)
    assert spark.read.parquet(out).columns == ["publisher", "genres"]
    main(["topics.list_topics", small_root], spark=spark)
    printed = capsys.readouterr().out.splitlines()
    assert printed[0] == "topic" and "_audit" not in printed and len(printed) > 1
