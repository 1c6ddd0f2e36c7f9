"""Exact copies against grouping in plain Python."""

from pyspark.sql import functions as F

from clickflow.llm import exact_copies

TEXTS = ["a b", "a \t\n b", "A b", "", None, " ", "a b ", "a b", "é", "long " * 50_000, "long\n" * 50_000, "a b"]
SCHEMA = "doc_id long, text string, digest string, first string, part string"


def _write(spark, path, rows):
    spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA).repartition(3).write.mode("append").parquet(path)


def _groups(found):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()}


def _plain(rows):
    groups = {}
    for i, text in rows:
        words = "".join(" " if c in " \t\n\v\f\r" else c for c in text or "")
        while "  " in words:
            words = words.replace("  ", " ")
        groups.setdefault(words, []).append(i)
    return {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}


def test_copies_equal_plain_groups(spark, tmp_path):
    rows = list(enumerate(TEXTS, start=10))
    _write(spark, f"{tmp_path}/documents", rows)
    assert _groups(exact_copies.copies(spark, f"{tmp_path}/documents")) == _plain(rows)


def test_texts_with_one_digest_are_compared_in_full(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    _write(spark, f"{tmp_path}/documents", rows)
    found = exact_copies.copies(spark, f"{tmp_path}/documents", fingerprint=lambda text: F.length(text) % 2)
    assert _groups(found) == _plain(rows)


def test_later_files_meet_what_is_remembered(spark, tmp_path):
    path, memory = f"{tmp_path}/documents", f"{tmp_path}/memory"
    first, second = [(5, "one"), (6, "two")], [(3, "one"), (7, "two"), (8, "three")]
    _write(spark, path, first)
    assert _groups(exact_copies.copies(spark, path, memory)) == _plain(first)
    _write(spark, path, second)
    assert _groups(exact_copies.copies(spark, path, memory)) == _plain(first + second)


def test_repeated_rows_and_null_ids(spark, tmp_path):
    _write(spark, f"{tmp_path}/documents", [(1, "a"), (1, "a"), (None, "a"), (None, "b")])
    found = exact_copies.copies(spark, f"{tmp_path}/documents").collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in found) == [(0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True)]


def test_empty_table(spark, tmp_path):
    _write(spark, f"{tmp_path}/documents", [])
    assert exact_copies.copies(spark, f"{tmp_path}/documents").collect() == []
