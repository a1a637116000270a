import pytest

from logtally.llm import __main__ as commands
from logtally.sources.tables import table_path

DOCUMENT_COLUMNS = "doc_id text lang source n_chars"


@pytest.fixture(autouse=True)
def session(spark, monkeypatch):
    monkeypatch.setattr(commands, "build_session", lambda name: spark)


@pytest.mark.parametrize(
    ("command", "tables", "columns"),
    [
        (
            "find-neighbours --k 3",
            "embeddings embeddings",
            "query_id rank vec_id score",
        ),
        ("drop-copies", "documents", DOCUMENT_COLUMNS),
        ("redact --min-confidence 0.9", "documents", DOCUMENT_COLUMNS),
        ("drop-lines", "documents", DOCUMENT_COLUMNS),
        ("decontaminate", "documents benchmark", DOCUMENT_COLUMNS),
        ("find-licenses", "documents", "doc_id n_words spans"),
        ("pack --length 256", "documents", "sequence_id ids doc_ids offsets"),
        ("format-chats", "conversations", "conv_id part whole text ids loss_mask"),
        ("score-quality", "documents labels", "doc_id strength score"),
        ("identify-languages", "documents documents", "doc_id lang_pred score"),
    ],
)
def test_command_writes_table_and_refuses_to_overwrite(
    spark, small_dir, folder, command, tables, columns
):
    args = [
        *command.split(),
        *(table_path(small_dir, t) for t in tables.split()),
        folder,
    ]
    commands.main(args)
    output_df = spark.read.parquet(folder)
    assert output_df.columns == columns.split() and output_df.count() > 0
    with pytest.raises(FileExistsError):
        commands.main(args)
