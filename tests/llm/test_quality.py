import os
import random
from collections import Counter

from pyspark.sql.functions import lit
from lendscope.llm.quality import QualityRule, apply_quality_rules
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    uses_python_udf,
    split_words,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "#", "\n", "é "], k=n)) for n in range(120)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *repetitive_texts,
                generate_text(1, 200_000),
                "x " * 100_000,
            ]
        ),
        (None, "no id"),
        (0, None),
    ]
    metrics_df = apply_quality_rules(create_documents_df(spark, rows)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        metrics_df.collect(),
        [(doc_id, *compute_quality_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_rejects_violating_text(spark):
    clean_text = generate_text(2, 200)
    lines = [generate_text(seed, 20) for seed in range(10)]
    texts_by_rule = {
        "too_short": generate_text(3, 49),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "word_length": clean_text.replace("ka", "ka" * 20),
        "symbols": clean_text.replace("lo", "lo#"),
        "letterless_words": " ".join(
            f"{word} {i}" for i, word in enumerate(clean_text.split())
        ),
        "capitals": clean_text.upper(),
        "stop_words": " ".join(word for word in clean_text.split() if len(word) > 3),
        "repeated_lines": "\n".join([clean_text, *["more"] * 6]),
        "repeated_line_text": "\n".join([*lines, *lines[:6]]),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}…" for line in lines),
    }
    results = apply_quality_rules(
        create_documents_df(
            spark,
            enumerate([*texts_by_rule.values(), clean_text, generate_text(3, 50)]),
        )
    ).collect()
    for rule_name, row in zip(texts_by_rule, results, strict=False):
        assert rule_name in row.failed_rules and not row.kept
    assert [(row.kept, row.failed_rules) for row in results[-2:]] == [(True, [])] * 2


def test_custom_rule_bounds_are_inclusive_and_empty_rules_keep_all_rows(spark):
    docs_df = create_documents_df(
        spark, enumerate(["a b c#", "a# b c#", "a b c d#", None])
    )
    rules = [
        QualityRule("third", "n_symbols", per="n_words", at_least=1 / 3, at_most=1 / 3)
    ]
    assert [row.kept for row in apply_quality_rules(docs_df, rules).collect()] == [
        True,
        False,
        False,
        True,
    ]
    assert all(
        row.kept for row in apply_quality_rules(docs_df, [], stop_words=[]).collect()
    )


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    docs_df = create_documents_df(spark, [(1, "a b")]).withColumns(
        {name: lit("own") for name in ("kept", "_fields", "odd.name")}
    )
    row = apply_quality_rules(docs_df).first()
    assert (row.kept, row["_fields"], row["odd.name"], row.n_words) == (
        False,
        "own",
        "own",
        2,
    )
    assert apply_quality_rules(docs_df.limit(0)).collect() == []


def test_filtered_plan_splits_text_once_without_python_udf_or_shuffle(spark):
    filtered_df = apply_quality_rules(create_documents_df(spark, [(1, "a")])).filter(
        "kept"
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not uses_python_udf(filtered_df)
        and "Exchange" not in plan
        and plan.count("split(") == 1
    )
