"""Test the predefined corpus queries and the pipeline against reference SQL, held-out labels and synthetic cases."""

import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    BENCHMARK_ITEM_SCHEMA,
    assert_matches_corpus_sql,
    junk,
    prose,
    with_conflicting_columns,
)
from trailmark.llm import plans, plans_sql
from trailmark.schemas import INT, LONG, build_struct
from trailmark.sources.scratch import materialize

LABELS_SCHEMA = build_struct(doc_id=LONG, quality=INT, toxic=INT)


def write_tables(output_dir, documents=(), labels=(), benchmark=()) -> str:
    output_dir.mkdir(exist_ok=True)
    tables = {
        "documents": (DOCUMENT_SCHEMA, documents),
        "labels": (LABELS_SCHEMA, labels),
        "benchmark": (BENCHMARK_ITEM_SCHEMA, benchmark),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.near_duplicates, plans_sql.NEAR_DUPLICATES),
        (plans.benchmark_contamination, plans_sql.BENCHMARK_CONTAMINATION),
        (plans.quality_rules, plans_sql.BASE_RULE_COUNTS),
    ],
    ids=["near_duplicates", "benchmark_contamination", "quality_rules"],
)
def test_plan_matches_reference_sql(spark, data_dir, plan, sql):
    assert_matches_corpus_sql(plan(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    ("plan", "table", "right", "accuracy"),
    [
        (plans.language_id, "documents", "lang = lang_pred", 0.99),
        (plans.quality_scores, "labels", "quality = predicted", 0.97),
        (plans.toxicity_scores, "labels", "toxic = predicted", 0.95),
    ],
)
def test_model_meets_accuracy_on_held_out_documents(
    spark, data_dir, plan, table, right, accuracy
):
    held_out_df = (
        plan(spark, data_dir)
        .where("held_out")
        .join(plans.read_table(spark, data_dir, table), "doc_id")
    )
    assert held_out_df.agg(F.avg(F.expr(right).cast("int"))).first()[0] >= accuracy


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rng = random.Random(0)
    docs = [(doc_id, prose(rng) if doc_id % 3 else junk(rng)) for doc_id in range(60)]

    def compute_scores(dir_name: str, flip_held_out: bool) -> list:
        is_flipped = [
            flip_held_out and zlib.crc32(str(doc_id).encode()) % 5 == 0
            for doc_id in range(60)
        ]
        labels = [
            (doc_id, int(bool(doc_id % 3) != is_flipped[doc_id]))
            for doc_id in range(60)
        ]
        return plans.quality_scores(
            spark, write_tables(tmp_path / dir_name, docs, labels)
        ).collect()

    assert_same_rows(compute_scores("flipped", True), compute_scores("true", False))


def test_source_mix_includes_all_documents_and_meets_targets(spark, data_dir):
    mix_pdf = plans.source_mix(spark, data_dir).toPandas()
    source_totals = mix_pdf.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first")
    )
    assert (
        mix_pdf["doc_id"].is_unique
        and len(mix_pdf) == plans.read_table(spark, data_dir, "documents").count()
    )
    assert (mix_pdf["taken"] <= 3 * mix_pdf["size"]).all() and (
        source_totals["taken"] - source_totals["target"]
    ).abs().max() <= 0.5
    assert source_totals["target"].sum() == pytest.approx(mix_pdf["size"].sum())
    assert (
        source_totals["target"].iloc[:3] / source_totals["target"].iloc[2]
    ).tolist() == pytest.approx([5, 2, 1])


def test_token_counts_report_truncation_at_token_limit(spark, tmp_path):
    counts_df = plans.token_counts(
        spark, write_tables(tmp_path, enumerate([None, "é", "a " * 2048, "a " * 2049]))
    )
    expected = [
        (0, 0, 0, False, 0),
        (1, 2, 1, False, 1),
        (2, 4096, 2048, False, 4096),
        (3, 4098, 2049, True, 4096),
    ]
    assert_same_rows(counts_df, expected)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    rng = random.Random(0)
    languages = enumerate(["aa", "bb"] * 30)
    clean_rows = [
        (doc_id, prose(rng, 120, lang), lang, rng.choice(["x", None]))
        for doc_id, lang in languages
    ]
    benchmark_text = prose(rng, 30)
    numeric_text = " ".join(f"{rng.randrange(10**6)}," for _ in range(99))
    bad_rows_by_stage = [
        [(100 + i, junk(rng), "aa") for i in range(20)] + [(120, None), (121, "")],
        [(200, numeric_text)],
        [(300, clean_rows[0][1]), (301, clean_rows[2][1] + " more"), clean_rows[4]],
        [(400, f"{prose(rng, 100)} {benchmark_text}")],
    ]
    rows = clean_rows + sum(bad_rows_by_stage, [])
    labels = [(row[0], int(row not in bad_rows_by_stage[0])) for row in rows]
    input_dir = write_tables(tmp_path, rows, labels, [(0, benchmark_text)])

    docs_df = with_conflicting_columns(
        plans.read_table(spark, input_dir, "documents"), ["doc", "score", "key"]
    )
    for (_, stage), bad_rows in zip(corpus_pipeline.STAGES, bad_rows_by_stage):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        for row in bad_rows:
            rows.remove(row)
        assert_same_rows(
            docs_df, [(*(*row, None, None)[:4], "mine", "mine", "mine") for row in rows]
        )
    ordered_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    assert sum(row.taken for row in ordered_rows if row.source == "x") == round(
        60 * 120 * 5 / 7
    )


def test_pipeline_accepts_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).isEmpty()
