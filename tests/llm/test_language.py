import zlib

import pytest
from pyspark.sql.functions import lit
from lendscope.llm.language import identify_language, train_dictionaries
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df

ENGLISH = "the children were walking through the forest and thinking about the weather "
GERMAN = "die kinder gingen durch den wald und dachten über das wetter nach "
DICTIONARIES = {"en": ENGLISH.encode(), "de": GERMAN.encode()}


def test_rejects_low_margins_and_scores_full_text(spark):
    cases = {
        "Walking through the FOREST!": ("en", "en"),
        "durch den Wald und dachten": ("de", "de"),
        ENGLISH * 100 + GERMAN * 5000: ("de", "de"),
        GERMAN * 100 + ENGLISH * 5000: ("en", "en"),
        "the forest " * 50_000 + GERMAN: ("en", "en"),
        "zzz": ("de", "und"),
        "123 !?": ("und", "und"),
        "": ("und", "und"),
        None: ("und", "und"),
    }
    docs_df = create_documents_df(spark, enumerate(cases)).withColumns(
        {"margin": lit("own"), "lang": lit("own")}
    )
    rows = identify_language(docs_df, DICTIONARIES).collect()
    assert [(row.best_language, row.language) for row in rows] == list(cases.values())
    assert [(row.margin, row.lang) for row in rows[5:]] == [(0, "own")] * 4


def test_dictionary_excludes_foreign_quotes_and_respects_size_limit(spark):
    rows = [(f"{ENGLISH} {i}", "en") for i in range(5)] + [
        (f"{GERMAN} {i}", "de") for i in range(5)
    ]
    training_df = spark.createDataFrame(
        [*rows, (f"wald {ENGLISH}", "de")], "text string, lang string"
    )
    assert set(train_dictionaries(training_df)["de"].decode().split()) == set(
        GERMAN.split()
    )
    assert train_dictionaries(training_df, dictionary_words=1)["de"] == b" wald "


def test_handles_edge_case_training_rows_and_zero_or_one_language(spark):
    rows = [
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (GERMAN, None),
        (None, "fr"),
        ("42", "es"),
        ("a", "it"),
    ]
    training_df = spark.createDataFrame(rows, "text string, lang string")
    trained_dictionaries = train_dictionaries(training_df)
    assert {
        language: set(content.decode().split())
        for language, content in trained_dictionaries.items()
    } == {
        "en": set(ENGLISH.split()),
        "it": {"a"},
    }
    assert train_dictionaries(training_df.limit(0)) == {}
    with pytest.raises(ValueError, match="more than 1"):
        train_dictionaries(training_df, max_languages=1)

    docs_df = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    for dictionaries in (trained_dictionaries, {"it": b"a"}, {}):
        predictions = identify_language(docs_df, dictionaries).collect()
        assert all(
            row.best_language in {*dictionaries, "und"} and 0 <= row.margin <= 1
            for row in predictions
        )
    assert identify_language(docs_df.limit(0), trained_dictionaries).collect() == []
