"""Test line deduplication against a pure-Python reference implementation."""

import random
from collections import defaultdict

import pytest

from barmart.llm.line_dedup import drop_common_lines
from barmart.session import scoped_settings
from tests.llm.corpus import (
    create_documents_df,
    collect_in_input_order,
    lower_ascii,
    make_edge_case_rows,
    place,
    generate_prose,
)


def reference_dedup_lines(rows: list, min_docs: int, keep_first: bool) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(place(doc_id))

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 10
            or len(doc_ids) < min_docs
            or (keep_first and min(doc_ids) == place(doc_id))
        )

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        results.append(
            (len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return results


@pytest.mark.parametrize(
    ("min_docs", "keep_first", "broadcast"), [(2, True, "10m"), (3, False, -1)]
)
def test_line_dedup_matches_reference(spark, min_docs, keep_first, broadcast):
    rng = random.Random(4)
    lines = [generate_prose(seed, 5) for seed in range(400)]
    lines += [
        "",
        "123456789",
        "ééééééééé",
        "1234567890",
        " All Rights\t",
        "all rights\r",
        "École du soir",
    ] * 8
    lines += ["école du soir", "\u00a0all rights"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(8))))
        for doc_id in range(200)
    ] + make_edge_case_rows()
    rows.append((300, "all rights\n" * 30_000 + "its own last line"))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        result_df = drop_common_lines(
            create_documents_df(spark, rows), min_docs, keep_first=keep_first
        )
        assert collect_in_input_order(
            result_df, "n_lines", "n_dropped", "kept_text"
        ) == reference_dedup_lines(rows, min_docs, keep_first)
