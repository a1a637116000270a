"""Apply a corpus operator to Parquet tables and write the result as a new Parquet table."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from logtally.llm import (
    chat,
    decontamination,
    language,
    licenses,
    line_dedup,
    neighbours,
    packing,
    personal_data,
    quality,
    simhash,
    tokens,
)
from logtally.session import build_session
from logtally.sinks.folders import require_path_absent


def find_neighbours(
    embeddings: DataFrame, queries: DataFrame, *, k: int = 20
) -> DataFrame:
    """Find the top-k embeddings by inner product for each query."""
    index = neighbours.build_index(neighbours.get_valid_vectors(embeddings))
    return neighbours.search(index, neighbours.get_valid_vectors(queries), k)


def drop_copies(documents: DataFrame, *, max_distance: int = 4) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return simhash.drop_near_duplicates(documents, max_distance=max_distance)


def redact(documents: DataFrame, *, min_confidence: float = 0.7) -> DataFrame:
    """Replace personal data (PII) in documents with placeholders."""
    return personal_data.redact(
        personal_data.find_personal_data(documents, min_confidence)
    )


def drop_lines(
    documents: DataFrame, *, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Deduplicate lines shared by many documents, keeping each line in only one document."""
    return line_dedup.deduplicate_lines(documents, min_chars, min_documents)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, *, min_tokens: int = 13
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        documents, benchmark, min_tokens=min_tokens
    )


def find_licenses(documents: DataFrame) -> DataFrame:
    """Find the spans of license names and notices in each document."""
    return licenses.find_licenses(documents)


def pack(documents: DataFrame, *, length: int = 2048, tokenizer: str = "") -> DataFrame:
    """Tokenize documents and pack the token IDs into sequences using best-fit bin packing."""
    chunks_df = tokens.tokenize_into_chunks(
        documents, length, tokenizer_file=tokenizer or None
    )
    return packing.assemble_sequences(packing.pack(chunks_df, length))


def format_chats(conversations: DataFrame, *, tokenizer: str = "") -> DataFrame:
    """Build the text, token IDs and loss mask for each conversation."""
    return chat.format_conversations(conversations, tokenizer or None)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each document's quality with a model trained on the labelled documents."""
    return quality.score_quality(documents, labels)


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict each document's language with a model trained on the labelled table's lang column."""
    return language.identify_languages(
        documents, language.train_language_model(labelled)
    )


# A command's positional parameters are input tables; its keyword-only parameters are CLI options.
COMMANDS = (
    *(find_neighbours, drop_copies, redact, drop_lines, decontaminate),
    *(find_licenses, pack, format_chats, score_quality, identify_languages),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="python -m logtally.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        for table in inspect.getfullargspec(command).args:
            subparser.add_argument(
                "tables", metavar=table, action="append", help="a Parquet table"
            )
        subparser.add_argument("output", help="a new folder")
        for name, default in (command.__kwdefaults__ or {}).items():
            option = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                option, type=type(default), default=default, help=str(default)
            )
        subparser.set_defaults(command=command)
    options = vars(parser.parse_args(argv))
    command, input_paths, output_dir = map(options.pop, ("command", "tables", "output"))
    spark = build_session(f"logtally {command.__name__}")
    require_path_absent(spark, output_dir)
    command(*map(spark.read.parquet, input_paths), **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
