"""Word count over a folder of text files."""

from __future__ import annotations

from emberflow.jobs import words


def test_every_file_of_the_folder_counts(spark, tmp_path):
    (tmp_path / "a.txt").write_text("hello world\n\nhello  spark \n")
    (tmp_path / "b.txt").write_text("hello\n")
    (tmp_path / "empty.txt").write_text("")
    counts = {r["word"]: r["ct"] for r in words.word_count_of_files(spark, str(tmp_path)).collect()}
    assert counts == {"hello": 3, "world": 1, "spark": 1, "": 2}
