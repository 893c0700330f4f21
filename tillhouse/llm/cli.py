"""Run one corpus operator on a Parquet table, and write its result to a folder that does not exist yet."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.llm.columns import END_TOKEN
from tillhouse.llm.credentials import find_secrets, redact_secrets
from tillhouse.llm.language import identify_languages, learn_profiles
from tillhouse.llm.line_quality import filter_clean_documents
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.mixing import mix_sources, weights_by_name
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import PackingRules, pack_sequences
from tillhouse.llm.page_diff import extract_main_text
from tillhouse.llm.ppm import score_documents
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.tokens import token_ids
from tillhouse.llm.top_k import search_top_k
from tillhouse.session import create_session


def dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, MinHash(options.shingle_words, options.threshold))


def shard(docs: DataFrame, options: Namespace) -> DataFrame:
    """Shuffle the documents into shards of nearly equal bytes, one folder each."""
    return assign_shards(docs, options.shards, seed=options.seed)


def identify(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add each document's language and how sure that is."""
    labelled = docs.sparkSession.read.parquet(options.labelled or options.input)
    return identify_languages(docs, learn_profiles(labelled))


def score(docs: DataFrame, options: Namespace) -> DataFrame:
    """Say how typical each document is of those that the models learn from."""
    return score_documents(docs, expr(options.learn_where))


def redact(docs: DataFrame, options: Namespace) -> DataFrame:
    """Mask the credentials that look real and belong to few owners."""
    return redact_secrets(docs, find_secrets(docs, options.repository, options.owner))


def extract(pages: DataFrame, options: Namespace) -> DataFrame:
    """Turn web pages into their main texts."""
    return extract_main_text(pages)


def clean(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove the lines that are not prose, and the documents that lose too much."""
    return filter_clean_documents(docs, most_lost=options.most_lost)


def search(vectors: DataFrame, options: Namespace) -> DataFrame:
    """Find each query's nearest embeddings by inner product."""
    return search_top_k(
        vectors, vectors.sparkSession.read.parquet(options.queries), options.k
    )


def mix(docs: DataFrame, options: Namespace) -> DataFrame:
    """Sample and repeat documents until the sources have the given weights."""
    weight = weights_by_name(options.weights, options.other_weight)
    return mix_sources(docs, weight, options.budget, options.most_copies, options.seed)


def pack(docs: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    tokens = token_ids(docs.sparkSession, options.tokenizer, options.end_token)
    return pack_sequences(
        docs, tokens, PackingRules(options.capacity, options.most_sources)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m tillhouse.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        operator: Callable[[DataFrame, Namespace], DataFrame], *partition_by: str
    ) -> Callable[..., object]:
        own = commands.add_parser(
            operator.__name__, help=operator.__doc__, description=operator.__doc__
        )
        own.add_argument("input")
        own.add_argument("output")
        own.set_defaults(operator=operator, partition_by=list(partition_by))
        return own.add_argument

    option = command(dedup)
    option("--shingle-words", type=int, default=MinHash.shingle_words)
    option(
        "--threshold",
        type=float,
        default=MinHash.threshold,
        help="the least Jaccard similarity of near copies",
    )

    option = command(shard, "shard")
    option("--shards", type=int, required=True)
    option("--seed", type=int, default=0)

    option = command(identify)
    option(
        "--labelled",
        help="a table of documents with a lang to learn from; by default the input",
    )

    option = command(score)
    option(
        "--learn-where",
        default="true",
        help="an SQL condition for the rows to learn from; by default all",
    )

    option = command(redact)
    option(
        "--repository",
        default="doc_id",
        help="the column that names a document's repository",
    )
    option("--owner", default="source", help="the column that names its owner")

    command(extract)

    option = command(clean)
    option(
        "--most-lost",
        type=float,
        default=0.5,
        help="the share of its text that a kept document may lose",
    )

    option = command(search)
    option(
        "--queries",
        required=True,
        help="a table of vec_id and embedding; a query never finds its own id",
    )
    option("-k", type=int, default=5)

    option = command(mix)
    option(
        "--weights",
        type=json.loads,
        default={},
        help='by source, as JSON: {"books": 3}',
    )
    option(
        "--other-weight",
        type=float,
        default=1.0,
        help="the weight of each source that is not named",
    )
    option(
        "--budget",
        type=float,
        default=1.0,
        help="the size of the mix as a multiple of the corpus",
    )
    option("--most-copies", type=int, default=1)
    option("--seed", type=int, default=0)

    option = command(pack)
    option("--tokenizer", required=True, help="a JSON file of the tokenizers library")
    option("--end-token", default=END_TOKEN)
    option(
        "--capacity",
        type=int,
        default=PackingRules.capacity,
        help="tokens in a sequence",
    )
    option(
        "--most-sources",
        type=int,
        default=PackingRules.most_sources,
        help="sources in a sequence",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    result = options.operator(create_session().read.parquet(options.input), options)
    result.write.parquet(options.output, partitionBy=options.partition_by)
