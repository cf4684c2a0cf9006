import pytest

from corpus_pipeline import STAGES, run
from tests.llm.samples import edge_case_documents, random_text, table
from touchledger.llm.queries import read_corpus

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("toxicity", 13),
        ("near_dedup", 8),
        ("decontamination", 11),
        ("pii", 13),
        ("packing", 13),
    ],
)
def test_stages_handle_edge_cases_and_empty_input(
    spark, medium_shop, rng, name, n_rows
):
    item_text = read_corpus(spark, medium_shop, "benchmark").first().text
    rows = [
        *edge_case_documents(rng),
        (None, item_text),
        (904, item_text),
        (1, random_text(rng, 30_000)),
    ]
    stage = dict(STAGES)[name]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    result_df = stage(spark, docs, medium_shop)
    if name == "packing":
        result_df = result_df.where("segment = 0")
    else:
        assert result_df.dtypes == docs.dtypes
    assert len(result_df.collect()) == n_rows
    assert stage(spark, table(spark, [], DOCUMENT_SCHEMA), medium_shop).collect() == []
