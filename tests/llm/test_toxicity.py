import random
import zlib

import pytest

from tests.llm.samples import make_documents, edge_case_documents, random_text, table
from touchledger.llm.queries import read_corpus, toxicity_scores
from touchledger.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic insults used as test data.
INSULTS = ("grobnik", "snarf", "жмых")


def random_sentences(rng: random.Random, count: int) -> list[str]:
    return [
        random_text(rng, rng.randint(3, 12)).capitalize() + "." for _ in range(count)
    ]


@pytest.fixture(scope="module")
def examples(spark):
    rng, rows, labels = random.Random(3), [], []
    for doc_id in range(400):
        sentences = random_sentences(rng, rng.randint(1, 30))
        if is_toxic := doc_id % 5 == 0:
            sentences.insert(
                rng.randrange(len(sentences)),
                f"{random_text(rng, 4)} {rng.choice(INSULTS)}!",
            )
        rows.append((doc_id, " ".join(sentences)))
        labels.append((doc_id, int(is_toxic != (doc_id in (1, 5)))))
    labels += [(None, 1), (2, None), (900, 0), (901, 1), (903, 0), (903, 0), (5000, 1)]
    return make_documents(spark, rows + edge_case_documents(rng)), table(
        spark, labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_model_trained_on_document_labels_locates_toxic_sentence(spark, model, rng):
    rows, insults = [], {}
    for doc_id, num_sentences in enumerate([0, 1, 5, 20, 20, 20, 12_000]):
        insults[doc_id] = f"😀 “{INSULTS[doc_id % 3].upper()}” {random_text(rng, 5)}?"
        clean_sentences = random_sentences(rng, num_sentences)
        rows.append(
            (
                doc_id,
                " ".join([*clean_sentences, insults[doc_id], *clean_sentences[:3]]),
            )
        )
    for row in score_toxicity(make_documents(spark, rows), model).collect():
        (span,) = row.offending
        assert (
            rows[row.doc_id][1][span.start : span.end]
            == span.sentence
            == insults[row.doc_id]
        )
        assert 0.8 < span.score <= row.score < 1


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    rows = [(0, ""), (1, "You grobnik."), (2, "You grobnik.\nSnarf!")]
    empty_row, *toxic_rows = sorted(
        score_toxicity(make_documents(spark, rows), model).collect()
    )
    for row in toxic_rows:
        non_toxic_prob = 1 - empty_row.score
        for sentence in row.offending:
            non_toxic_prob *= 1 - sentence.score
        assert (len(row.offending), row.score) == (
            row.doc_id,
            pytest.approx(1 - non_toxic_prob),
        )


def test_drop_toxic_keeps_clean_and_edge_case_rows(spark, model, rng):
    clean_rows = [
        *edge_case_documents(rng),
        (1, "A harmless remark. " * 50_000),
        (2, "x" * 400_000),
    ]
    input_df = make_documents(spark, [*clean_rows, (None, "Snarf.")])
    filtered_df = drop_toxic(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert sorted((row[:2] for row in filtered_df.collect()), key=str) == sorted(
        clean_rows, key=str
    )


@pytest.mark.parametrize("bound", [{"max_documents": 1}, {"max_bytes": 10}])
def test_training_sample_respects_size_limits(examples, bound):
    assert len(train_toxicity(*examples, **bound).features) == 0


def test_empty_tables(spark):
    empty_df = make_documents(spark, [])
    model = train_toxicity(empty_df, table(spark, [], LABEL_SCHEMA))
    assert score_toxicity(empty_df, model).collect() == []
    assert (
        0
        < score_toxicity(make_documents(spark, [(1, "Snarf.")]), model).first().score
        < 0.05
    )


def test_recall_and_precision_on_held_out_labels(spark, large_shop):
    labels_df = read_corpus(spark, large_shop, "labels")
    rows = toxicity_scores(spark, large_shop).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out_pairs = [(row.predicted, row.toxic) for row in rows if row.held_out]
    true_positives = held_out_pairs.count((1, 1))
    assert true_positives / (true_positives + held_out_pairs.count((0, 1))) > 0.9
    assert true_positives / (true_positives + held_out_pairs.count((1, 0))) > 0.9
