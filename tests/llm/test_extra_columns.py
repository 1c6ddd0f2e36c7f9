"""Columns that documents bring along come through every filter unchanged, whatever their names."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from clickflow.llm import articles, line_rules, packing, toxicity
from clickflow.llm.queries import word_tokenizer

NAMES = [
    "score", "toxic", "labelled", "size", "source_size", "target", "copies", "rate", "seed", "document", "rated_source", "part", "key", "id",
    "place", "component_id", "start", "words", "length", "ids", "row", "line", "host", "known", "full_text", "_text", "_cuts", "bucket", "n", "col",
]


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts of two sources."""
    pick = random.Random(4)
    rows = [(i, " ".join(f"w{pick.randrange(4000)}" for _ in range(70)), "en", f"s{i % 2}", 5) for i in range(40)]
    made = spark.createDataFrame([*rows, (40, None, None, None, None), (41, "", "en", "s0", 0)], "doc_id long, text string, lang string, source string, n_chars long")
    return made.select("*", *[F.concat(F.lit(f"{name} of "), "doc_id").alias(name) for name in NAMES]).cache()


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES[:-1]], ids=lambda f: f.__name__)
def test_stages_keep_extra_columns(spark, documents, tmp_path, stage):
    labels = spark.createDataFrame([(i, 0, int(i < 5)) for i in range(30)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = stage(spark, documents, str(tmp_path))
    assert kept.columns == documents.columns
    rows = kept.collect()
    assert len({r.doc_id for r in rows}) > 20
    for r in rows:
        assert all(r[name] == f"{name} of {r.doc_id}" for name in NAMES)


def test_operators_ignore_extra_columns(spark, documents):
    labels = spark.createDataFrame([(i, int(i < 5)) for i in range(30)], "doc_id long, toxic int")
    scores = toxicity.scored(documents, toxicity.trained(documents, labels))
    assert scores.schema["score"].dataType.typeName() == "double" and scores.count() == 42
    assert packing.packed_documents(documents, word_tokenizer()).select("doc_id").distinct().count() == 42
    assert line_rules.with_line_verdict(documents).count() == 42
    assert line_rules.without_frequent_lines(documents.drop("full_text")).count() == 42


PARAGRAPH = "The council met on Monday and agreed on a new plan for the old harbour, after many hours of talks. "


@pytest.mark.parametrize("layout", [
    '<div class="content has-sidebar">{}</div><div class="sidebar">Beside</div>',
    '<div class="content sidebar-left">{}</div><ul class="main-menu"><li>Beside</ul>',
    '<article><div class="share-price">{}</div><div class="share-buttons">Beside</div></article>',
    '<div id="main"><div class="post-body">{}</div><div id="user-comments">Beside</div></div>',
    '<table><tr><td class="nav">Beside<td class="story">{}</table>',
])
def test_names_of_elements_do_not_hide_the_article(layout):
    page = layout.format(f"<p>{PARAGRAPH}<p>{PARAGRAPH}")
    assert articles.main_text(page, articles.best_path(page)[0]) == "\n".join([PARAGRAPH.strip()] * 2)
