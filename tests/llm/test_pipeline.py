import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from logtally.llm.queries import read_corpus_table
from logtally.session import materialize
from logtally.sources.tables import table_path
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import make_arrow_table, write_data_dir, collect_sorted

FOOTER = generate_text(1000, 10)
QUESTION = generate_text(1001, 25)


def write_corpus_dir(directory, rows):
    docs = [(doc_id, text, "xx", None, len(text or "")) for doc_id, text in rows]
    data_dir = write_data_dir(directory, documents=docs)
    items = make_arrow_table("item_id bigint, text string", [(1, QUESTION)])
    pq.write_table(items, table_path(data_dir, "benchmark"))
    return data_dir


@pytest.fixture
def data_dir(tmp_path):
    rows = [(n, f"{generate_text(n, 300)}\n{FOOTER}") for n in range(6)]
    rows += [(10, None), (11, ""), (12, "404 - 500")]
    rows += [(20, generate_text(0, 300)), (21, generate_text(1, 300) + " ka")]
    rows += [
        (30, f"{generate_text(30, 90)} {QUESTION} {generate_text(31, 90)}"),
        (40, generate_text(40, 30_000)),
    ]
    return write_corpus_dir(tmp_path, [*rows, rows[2], (None, generate_text(50, 100))])


def test_each_stage_transforms_previous_stage_output(strained_spark, data_dir):
    docs = with_conflicting_columns(
        read_corpus_table(strained_spark, data_dir, "documents")
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(strained_spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append([doc_id for (doc_id,) in collect_sorted(docs, "doc_id")])
    assert (
        ids_by_stage[0]
        == ids_by_stage[1]
        == [None, 0, 1, 2, 2, 3, 4, 5, 20, 21, 30, 40]
    )
    assert ids_by_stage[2:] == [[None, *range(6), 30, 40], [None, *range(6), 40]]
    output_rows = collect_sorted(docs, "doc_id", "text", "n_chars")
    assert [doc_id for doc_id, text, _ in output_rows if FOOTER in text] == [5]
    assert all(n_chars == len(text) for _, text, n_chars in output_rows)


def test_pipeline_packs_cleaned_documents(spark, data_dir):
    chunks = collect_sorted(run(spark, data_dir), "doc_id", "length", "offset", "ids")
    assert {chunk[0] for chunk in chunks} == {None, *range(6), 40}
    assert all(
        len(ids) == 4 * length <= 4 * (2048 - offset)
        for _, length, offset, ids in chunks
    )


def test_empty_corpus(spark, tmp_path):
    assert collect_sorted(run(spark, write_corpus_dir(tmp_path, []))) == []
