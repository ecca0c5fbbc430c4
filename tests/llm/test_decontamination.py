import random
import re

from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    BENCHMARK_ITEM_SCHEMA,
    BLANK_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)
from trailmark.llm import decontamination
from trailmark.llm.decontamination import (
    OverlapConfig,
    find_benchmark_passages,
    build_contamination_report,
    drop_contaminated,
)
from trailmark.operators import joins

PASSAGE = [f"w{i}" for i in range(13)]


def split(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def expected_report_row(
    doc_id: int | None, text: str | None, items: list[tuple]
) -> tuple:
    doc_words = split(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items if split(item_text)
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            i for i in range(len(doc_words)) if doc_words[i : i + ngram_size] in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_item_ids.add(item_id)
    return (
        doc_id,
        len(doc_words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(doc_words),
    )


def test_report_matches_brute_force_without_prefilter_or_broadcast(
    cramped, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_BITS", 64)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(0)
    passages = [words(rng, length) for length in (1, 2, 3, 4, 12, 13, 14, 40, 40)] + [
        ["ha"] * 20
    ]
    items = [(i + 5, " ".join(passage)) for i, passage in enumerate(passages)]
    items += [
        items[7],
        (100, items[8][1].upper()),
        (None, "no name"),
        (1, None),
        (2, "?!"),
        (3, "Été à"),
    ]
    texts = [
        *BLANK_TEXTS,
        "No, name!",
        "ha " * 12,
        "ha " * 50,
        "Été-à",
        "été à",
        *(text for _, text in items),
    ]
    for _ in range(120):
        fragments = [
            rng.choice(passages)[
                rng.choice([0, 0, 1, 9]) : rng.choice([99, 99, 12, 30])
            ]
            for _ in range(3)
        ]
        padded_words = [
            word
            for fragment in fragments
            for word in fragment + words(rng, rng.randrange(3))
        ]
        texts.append(rng.choice([" ", ", ", "\n"]).join(padded_words))
    rows = [
        *enumerate(texts),
        (30, texts[30]),
        (30, texts[31]),
        (None, texts[32]),
        (None, None),
    ]
    report = build_contamination_report(
        make_df(cramped, DOCUMENT_SCHEMA, rows),
        make_df(cramped, BENCHMARK_ITEM_SCHEMA, items),
    )
    assert_same_rows(
        report.drop("key"), [expected_report_row(*row, items) for row in rows]
    )


def test_drops_documents_with_five_percent_overlap_even_at_end_of_long_text(spark):
    passage = " ".join(PASSAGE)
    texts = [
        "x " * 247 + passage,
        "x " * 248 + passage,
        "x " * 200_000 + f"{passage} " * 900,
        None,
        passage[3:],
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), ["key", "row", "n_words", "contaminated"]
    )
    assert_same_rows(
        drop_contaminated(docs, make_df(spark, BENCHMARK_ITEM_SCHEMA, [(0, passage)])),
        docs.filter("doc_id IN (1, 3, 4)"),
    )


def test_lower_containment_threshold_matches_any_single_word_substitution(spark):
    variants = [["before", *PASSAGE[:i], "other", *PASSAGE[i + 1 :]] for i in range(13)]
    docs = documents(
        spark,
        map(" ".join, [*variants, [*variants[3][:9], "other", *variants[3][10:]]]),
    )
    matches = find_benchmark_passages(
        docs,
        make_df(spark, BENCHMARK_ITEM_SCHEMA, [(7, " ".join(PASSAGE))]),
        OverlapConfig(containment_percent=70),
    )
    assert_same_rows(matches, [(doc_id, "7", 1, 14) for doc_id in range(13)])


def test_reports_all_duplicates_despite_per_batch_text_deduplication(cramped):
    contaminated_text = " ".join(["before", *PASSAGE])
    rows = [
        *enumerate(["clean words", contaminated_text, None] * 100),
        (1, contaminated_text),
        (None, contaminated_text),
    ]
    docs = make_df(cramped, DOCUMENT_SCHEMA, rows)
    items = [(7, " ".join(PASSAGE))]
    report = build_contamination_report(
        docs, make_df(cramped, BENCHMARK_ITEM_SCHEMA, items)
    )
    assert_same_rows(
        report.drop("key"), [expected_report_row(*row, items) for row in rows]
    )
    passages = find_benchmark_passages(
        docs, make_df(cramped, BENCHMARK_ITEM_SCHEMA, items)
    )
    assert_same_rows(
        passages, [(doc_id, "7", 1, 14) for doc_id in (*range(1, 300, 3), None)]
    )


def test_handles_empty_documents_or_benchmark_table(spark):
    report = build_contamination_report(
        documents(spark, ["two words"]), make_df(spark, BENCHMARK_ITEM_SCHEMA)
    )
    assert_same_rows(report.drop("key"), [(0, 2, 0, [], False)])
    assert build_contamination_report(
        documents(spark, []), make_df(spark, BENCHMARK_ITEM_SCHEMA, [(0, "two words")])
    ).isEmpty()
