"""Tests for the toxicity grammar and model training. All abusive sentences are synthetic."""

import pytest
from pyspark.sql import functions as F

from quarterhouse.llm import queries, toxicity
from quarterhouse.llm.corpus import LABELS
from quarterhouse.llm.toxicity import ToxicityModel
from quarterhouse.llm.toxicity_grammar import ClauseGrammar, tokenize_clauses
from tests.helpers import add_input_file, to_multiset, make_df, collect_rows
from tests.llm.helpers import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SCORES = {
    "What a day": 0,
    "What an idiot": 1,
    "What a total idiot": 1.5,
    "You are an idiot": 2,
    "Idiot that you are": 2,
    "You went home long before the idiot": 1,
    "An idiot met an idiot": 2,
    "That isn’t an idiot": 0.1,
    "You are no idiot": 0.2,
    "Not wise but an idiot": 1,
    "It was not. An idiot": 1,
    "They said that you are an idiot": 0.2,
    'The word "idiot" suits an idiot': 1.1,
    "I will kill you": 2,
    "I'll never hurt you": 0.2,
    "Hard work may kill you": 0.6,
    "I will kill the process": 0.05,
}


@pytest.mark.parametrize("text", SCORES)
def test_toxicity_score_is_weighted_by_context(text):
    grammar = ClauseGrammar()
    score = sum(
        grammar.score(words, lambda word: word == "idiot")
        for words in tokenize_clauses(text)
    )
    assert score == pytest.approx(SCORES[text])


def test_model_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    confusion_matrix = to_multiset(
        scored_df.join(LABELS.read(spark, data_dir), "doc_id").select(
            "toxic", "predicted"
        )
    )
    # About 5% of toxic documents are junk text with no detectable insult left.
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 50
    )
    assert confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    add_input_file(tmp_path, LABELS, [(doc_id, 1) for doc_id in range(10)])
    training_ids = {
        doc_id
        for doc_id, _ in collect_rows(
            queries.read_training_labels(spark, str(tmp_path))
        )
    }
    assert training_ids == set(range(10)) - {5, 7}


def test_learns_insults_without_overfitting_to_near_duplicates(as_if_large):
    clean = [generate_text(seed, 60) for seed in range(200)]
    toxic = [
        f"{generate_text(seed, 30)} grolp {generate_text(1000 + seed, 30)} grolp"
        for seed in range(200, 220)
    ]
    near_duplicates = [
        f"{generate_text(999, 200)} grolp grolp harmless {i}" for i in range(100)
    ]
    rows = list(enumerate(clean + toxic + near_duplicates)) + [
        (None, "grolp"),
        (0, None),
    ]
    rows += [(3, "long " * 500_000)]
    labels = [(n, int(n >= 200)) for n in range(320)] + [
        (None, 1),
        (1, None),
        (200, 0),
        (2, 7),
    ]

    model = toxicity.fit_toxicity(
        with_conflicting_columns(make_documents_df(as_if_large, rows)).withColumn(
            "toxic", F.lit(1)
        ),
        make_df(as_if_large, LABELS, labels),
    )

    # With thousands of words, a few will appear only in toxic documents by chance.
    learned_words = model.lexicon.keys() - ToxicityModel().lexicon.keys()
    assert (
        "grolp" in learned_words
        and "harmless" not in learned_words
        and len(learned_words) < 5
    )
    unseen_df = make_documents_df(
        as_if_large, [(1, "You grolp, you grolp."), (2, "harmless"), (3, "not a grolp")]
    )
    predictions = collect_rows(
        toxicity.score_toxicity(unseen_df, model), "doc_id", "predicted"
    )
    assert sorted(predictions) == [(1, 1), (2, 0), (3, 0)]


def test_empty_labels_use_default_model_and_preserve_edge_case_rows(spark):
    input_df = with_conflicting_columns(
        make_documents_df(spark, [*make_edge_case_rows(), (9, "You are an idiot.")])
    )
    model = toxicity.fit_toxicity(input_df, make_df(spark, LABELS, []))
    filtered_df = toxicity.drop_toxic(input_df, model)
    assert model == ToxicityModel()
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        make_edge_case_rows()
    )
    assert_columns_preserved(filtered_df, input_df)
    assert (
        toxicity.score_toxicity(input_df, model).filter("score BETWEEN 0 AND 1").count()
        == 12
    )
    assert toxicity.score_toxicity(make_documents_df(spark, []), model).isEmpty()
