"""Apply a corpus operator to a Parquet table and write the result to a new Parquet table."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.errors import UsageError
from changewarden.llm.bpe import encode_documents
from changewarden.llm.chat import format_conversations
from changewarden.llm.exact_dedup import drop_exact_duplicates
from changewarden.llm.frames import stage
from changewarden.llm.jaccard import Similarity, drop_near_duplicates
from changewarden.llm.language_id import predict_language, train_language_model
from changewarden.llm.licenses import find_license_notices
from changewarden.llm.packing import build_sequences, chunk_documents, pack_pieces
from changewarden.llm.pseudo_likelihood import score_documents, train_masked_model
from changewarden.llm.queries import BYTE_VOCABULARY, TOXICITY_THRESHOLD
from changewarden.llm.simhash import with_fingerprints, with_neighbours
from changewarden.llm.tokenizing import Vocabulary
from changewarden.llm.toxicity import predict_toxicity, train_toxicity_model
from changewarden.session import build_session
from changewarden.storage.folders import Location

# The id of ``<|endoftext|>`` in the default vocabulary.
END_OF_TEXT = 50256


def known_languages(docs: DataFrame) -> DataFrame:
    """Keep documents identified as one of the languages in the lang column."""
    return docs.filter(predict_language("text", train_language_model(docs))["accepted"])


def non_toxic(
    docs: DataFrame, labels: str, toxic_from: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Drop toxic documents using a model trained on a table with doc_id and toxic columns."""
    model = train_toxicity_model(docs, docs.sparkSession.read.parquet(labels))
    return docs.filter(predict_toxicity("text", model) < toxic_from)


def distinct(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return drop_exact_duplicates(docs)


def dissimilar(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(docs, Similarity(words, threshold))


def fingerprints(docs: DataFrame, radius: int = 3) -> DataFrame:
    """Compute each document's SimHash and count its neighbours within a Hamming radius."""
    return with_neighbours(stage(with_fingerprints(docs)), radius, blocks=radius + 3)


def licenses(docs: DataFrame) -> DataFrame:
    """List every license notice with its document id and span."""
    return docs.select("doc_id", F.inline(find_license_notices("text")))


def likelihoods(docs: DataFrame) -> DataFrame:
    """Score each document's pseudo-likelihood under a model trained on the corpus."""
    return score_documents(docs, train_masked_model(docs))


def tokens(docs: DataFrame, vocabulary: str = BYTE_VOCABULARY) -> DataFrame:
    """Encode each document as token ids."""
    return encode_documents(docs, Vocabulary.load(vocabulary))


def sequences(
    docs: DataFrame,
    vocabulary: str = BYTE_VOCABULARY,
    capacity: int = 1024,
    end_id: int = END_OF_TEXT,
) -> DataFrame:
    """Pack documents into training sequences padded with the end token id."""
    chunks = chunk_documents(docs, Vocabulary.load(vocabulary), capacity, end_id)
    return build_sequences(pack_pieces(chunks, capacity), capacity, pad_id=end_id)


def chats(turns: DataFrame, vocabulary: str = BYTE_VOCABULARY) -> DataFrame:
    """Format rows of conv_id, turn, role and text as training examples with loss masks."""
    return format_conversations(turns, Vocabulary.load(vocabulary))


COMMANDS = (
    *(known_languages, non_toxic, distinct, dissimilar),
    *(fingerprints, licenses, likelihoods),
    *(tokens, sequences, chats),
)


def build_parser() -> argparse.ArgumentParser:
    """Build a subcommand per command, with an option for each parameter after the DataFrame."""
    parser = argparse.ArgumentParser(
        prog="python -m changewarden.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--input", required=True, help="a Parquet file or folder"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        for name, param in list(inspect.signature(command).parameters.items())[1:]:
            is_required = param.default is param.empty
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=param.annotation,
                default=param.default,
                required=is_required,
                help=None if is_required else "default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Exits with 0 on success and 2 on a usage error; nothing is overwritten."""
    args = vars(build_parser().parse_args(argv))
    command, source, target = map(args.pop, ("command", "input", "output"))
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if not Location(spark, source).exists():
            raise UsageError(f"there is nothing at {source}")
        if Location(spark, target).exists():
            raise UsageError(f"{target} exists already")
        command(spark.read.parquet(source), **args).write.parquet(target)
    except UsageError as error:
        print(f"changewarden.llm: {error}", file=sys.stderr)
        return 2
    return 0
