"""Test that each pipeline stage is applied and that clean documents pass through unchanged."""

import pytest

import corpus_pipeline
from heliolake.session import create_small_dataframe
from tests.concurrently import submit_cases
from tests.llm.building import DOCUMENT_SCHEMA, collect_sorted, generate_text

BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_TEXTS = {
    doc_id: generate_text(200, doc_id, "bb" if doc_id % 2 else "aa")
    for doc_id in range(10)
}
# Dummy credential for testing only.
TEXT_WITH_SECRET = generate_text(50, "leak") + " password=hunter22"
STAGES = dict(corpus_pipeline.STAGES)


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "aa"
) -> tuple:
    return doc_id, text, lang, "web", None if text is None else len(text)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rows = [
        *(
            make_document(doc_id, text, "bb" if doc_id % 2 else "aa")
            for doc_id, text in CLEAN_TEXTS.items()
        ),
        make_document(20, None),
        make_document(21, "12345"),
        make_document(22, "Совсем другое письмо", None),
        make_document(30, CLEAN_TEXTS[0]),
        make_document(31, CLEAN_TEXTS[2] + " thre"),
        make_document(40, f"{generate_text(50, 'host')} {BENCHMARK_ITEM[20:].upper()}"),
        make_document(50, TEXT_WITH_SECRET),
    ]
    path = tmp_path_factory.mktemp("corpus")
    create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    long_text = generate_text(50_000, "long")
    edge_case_rows = [
        make_document(1, long_text),
        make_document(1, long_text),
        make_document(2, ""),
        make_document(None, CLEAN_TEXTS[0], None),
        (None,) * 5,
    ]
    conflicting_columns = [
        f"0 AS {name}" for name in ("score", "row_key", "secrets", "ids", "decoded")
    ]

    def run_case(case: tuple[str, str]):
        dataset, stage = case
        docs = create_small_dataframe(
            spark, edge_case_rows if dataset == "odd" else [], DOCUMENT_SCHEMA
        ).selectExpr("*", *conflicting_columns)
        return docs.columns, STAGES[stage](spark, docs, folder).toArrow().sort_by(
            "doc_id"
        )

    yield from submit_cases(request, run_case)


def test_pipeline_applies_every_stage(spark, folder, tmp_path, library_encoding):
    encoded = collect_sorted(corpus_pipeline.run(spark, folder, str(tmp_path)))
    stage_outputs = {
        name: collect_sorted(spark.read.parquet(f"{tmp_path}/{name}.parquet"))
        for name in STAGES
    }
    dirty_ids_by_stage = [
        [row["doc_id"] for row in rows[len(CLEAN_TEXTS) :]]
        for rows in stage_outputs.values()
    ]
    assert dirty_ids_by_stage == [[30, 31, 40, 50], [40, 50], [50], [50], [50]]

    masked = TEXT_WITH_SECRET.replace("hunter22", "[SECRET]")
    assert tuple(stage_outputs["secret_scan"][-1].values()) == make_document(50, masked)
    assert [library_encoding.decode(row["ids"]) for row in encoded] == [
        *CLEAN_TEXTS.values(),
        masked,
    ]
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in encoded
    )


@pytest.mark.parametrize(
    "case",
    [(dataset, stage) for stage in STAGES for dataset in ("odd", "no")],
    ids="-".join,
)
def test_stage_handles_edge_case_rows_and_empty_input(results, case):
    dataset, stage = case
    input_columns, result = results[case].result()
    expected_ids = {"language_id": [1, 1, None], "near_duplicates": [1, 2, None, None]}
    assert result["doc_id"].to_pylist() == (
        expected_ids.get(stage, [1, 1, 2, None, None]) if dataset == "odd" else []
    )
    assert result.column_names == input_columns or stage == "bpe_encoding"


def test_drops_only_texts_without_letters_from_unlabelled_corpus(spark, folder):
    unlabelled_df = create_small_dataframe(
        spark,
        [make_document(1, CLEAN_TEXTS[0], None), make_document(2, "12", None)],
        DOCUMENT_SCHEMA,
    )
    assert [
        row["doc_id"]
        for row in collect_sorted(STAGES["language_id"](spark, unlabelled_df, folder))
    ] == [1]


def test_drops_texts_with_ambiguous_language(spark, folder):
    # Five labels share the same training texts, so each text fits all five equally and cannot be classified.
    ambiguous_rows = [
        make_document(None, generate_text(200, seed), lang)
        for seed in range(10)
        for lang in "vwxyz"
    ]
    unambiguous_rows = [
        make_document(seed, generate_text(200, seed, "bb"), "bb") for seed in range(10)
    ]
    filtered_df = STAGES["language_id"](
        spark,
        create_small_dataframe(
            spark, ambiguous_rows + unambiguous_rows, DOCUMENT_SCHEMA
        ),
        folder,
    )
    assert [row["doc_id"] for row in collect_sorted(filtered_df)] == list(range(10))
