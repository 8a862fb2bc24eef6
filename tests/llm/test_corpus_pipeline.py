"""Stages of the corpus pipeline on made-up documents."""

import random
from collections import Counter

import corpus_pipeline
from poststream.llm import mixing


def test_languages_leave_the_mixing_stage_at_their_target_shares(spark, scratch_dir):
    """The words are invented: each language has its own."""
    rng = random.Random(11)
    have = {"en": 2800, "de": 480, "fr": 480, "es": 240}
    text = lambda lang: " ".join(f"{lang}{rng.randrange(60)}" for _ in range(40))
    rows = [(text(lang), lang) for lang, n in have.items() for _ in range(n)]
    documents = spark.createDataFrame([(i, t, lang, "x", len(t)) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(len(rows))], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    used = Counter(row.lang for row in corpus_pipeline.mix_domains(spark, documents, scratch_dir).select("lang").collect())
    for lang in have:
        assert abs(used[lang] / used.total() - mixing.TARGETS[lang]) < 0.015
