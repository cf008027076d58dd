"""Test quality rules against a pure-Python reference implementation and on texts of known quality."""

import base64
import random
import textwrap
from collections import Counter

from barmart.llm.quality import QualityRules, drop_low_quality, assess_quality
from tests.llm.corpus import (
    create_documents_df,
    collect_in_input_order,
    make_edge_case_rows,
    generate_prose,
    split_words,
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


# Both kinds of low-quality text are synthetic.
def make_random_text(n_bytes: int) -> str:
    return " ".join(
        textwrap.wrap(
            base64.b64encode(random.Random(n_bytes).randbytes(n_bytes)).decode(), 12
        )
    )


def make_product_listing(n_lines: int) -> str:
    return "\n".join(
        f"product-number-{number} in-stock-now-{number}" for number in range(n_lines)
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "é", "#", "<c>", " ", " ", " ", "\n", "\r\n"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(400))))
        for doc_id in range(300)
    ] + make_edge_case_rows()
    quality_df = assess_quality(create_documents_df(spark, rows))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_in_input_order(quality_df, *columns) == [
        reference_quality_metrics(text) for _, text in rows
    ]


def test_prose_of_any_length_and_script_is_kept(spark):
    latin_to_cyrillic = {ord("a") + offset: ord("а") + offset for offset in range(26)}
    texts = [
        generate_prose(n_words, n_words)
        for n_words in (50, 90, 200, 1_000, 5_000, 30_000)
    ]
    texts.append(texts[3].translate(latin_to_cyrillic))
    assert drop_low_quality(
        create_documents_df(spark, list(enumerate(texts)))
    ).count() == len(texts)


def test_reports_rejection_reason_for_low_quality_text(spark):
    reason_by_text = {
        None: "too_short",
        generate_prose(1, 49): "too_short",
        generate_prose(2, 40) * 3: "repeated_words",
        make_product_listing(200): "repetitive",
        make_random_text(3_000): "incompressible",
        make_product_listing(100) + "\n" + make_random_text(4_000): "odd_chunks",
        generate_prose(3, 3_000) + "\n" + make_random_text(600): None,
    }
    quality_df = assess_quality(
        create_documents_df(spark, list(enumerate(reason_by_text)))
    )
    assert collect_in_input_order(quality_df, "reason", "kept") == [
        (reason, reason is None) for reason in reason_by_text.values()
    ]


def test_compression_thresholds_depend_on_text_length(spark):
    rules = QualityRules(
        bands=((1_000, 0.0, 2.0), (10_000, 0.9, 2.0)), max_odd_chunk_percent=100
    )
    quality_df = assess_quality(
        create_documents_df(
            spark, [(1, generate_prose(1, 100)), (2, generate_prose(1, 3_000))]
        ),
        rules,
    )
    assert collect_in_input_order(quality_df, "reason") == [(None,), ("repetitive",)]


def test_chunks_cover_the_whole_text(spark):
    quality_df = assess_quality(
        create_documents_df(
            spark, [(size, "x" * size) for size in (0, 1_023, 1_024, 1_025, 2_048)]
        )
    )
    assert collect_in_input_order(quality_df, "n_chunks") == [
        (0,),
        (0,),
        (1,),
        (2,),
        (2,),
    ]
    assert collect_in_input_order(quality_df, "compression_ratio")[0] == (None,)
