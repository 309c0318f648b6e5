"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import pyarrow.parquet as pq

import corpus_pipeline
from quarterhouse.llm.corpus import DOCUMENTS, LABELS
from quarterhouse.llm.queries import WORD_TOKENIZER
from tests.helpers import add_input_file, to_multiset
from tests.llm.helpers import (
    make_documents_df,
    packed_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_tokenization import get_reference_token_ids


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    shared_passage = generate_text(9, 60)
    texts = {
        1: "You are an idiot, you total moron.",
        2: generate_text(2, 200),
        3: generate_text(2, 200),
        4: generate_text(2, 201),
        5: f"{generate_text(5, 100)}:{shared_passage}",
        6: f"{generate_text(6, 100)};{shared_passage}",
        7: None,
        None: generate_text(8, 50),
    }
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in texts.items()
    ]
    add_input_file(tmp_path, DOCUMENTS, rows + rows[4:5])
    add_input_file(tmp_path, LABELS, [(1, 1), (2, 0), (6, 0), (None, None)])

    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{1}, {1, 2}, {1, 2, 4}, {1, 2, 4}]
    ):
        stage_output = pq.read_table(tmp_path / "out" / stage_name)
        assert stage_output.column_names == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ]
        assert set(stage_output["doc_id"].to_pylist()) == texts.keys() - dropped_ids
        assert all(
            row["n_chars"] == len(row["text"] or "") for row in stage_output.to_pylist()
        )
    expected_texts = {doc_id: texts[doc_id] for doc_id in (3, 5, 7, None)} | {
        6: f"{generate_text(6, 100)};"
    }
    assert to_multiset(packed.select("doc_id", "ids")) == to_multiset(
        (doc_id, packed_ids(get_reference_token_ids(WORD_TOKENIZER, text) + [0]))
        for doc_id, text in expected_texts.items()
    )


def test_all_stages_handle_empty_input_with_extra_columns(spark, corpus_dir):
    empty_df = with_conflicting_columns(make_documents_df(spark, []))
    results = [
        stage(spark, empty_df, corpus_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
