"""Command-line interface. Run `python -m vicinage --help` for usage."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vicinage import api
from vicinage.embedders import Embedder, HashingEmbedder, OnnxEmbedder, ServiceEmbedder
from vicinage.embedders.base import DEFAULT_DIMENSION
from vicinage.embedders.latent import load_latent
from vicinage.errors import VicinageError
from vicinage.plans.chains import LINK_PREFIX
from vicinage.plans.maintenance import restore
from vicinage.plans.searches import DEFAULT_HITS
from vicinage.queries.catalog import all_queries
from vicinage.runtime import build_session
from vicinage.sources.dump import write_dump
from vicinage.sources.jdbc import Database
from vicinage.store.database import DEFAULT_STORE, VectorStore

_INDEXERS = {
    "words": api.index_words,
    "definitions": api.index_definitions,
    "articles": api.index_articles,
    "cards": api.index_cards,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.endpoint and not args.model:
        parser.error("--endpoint needs --model")
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    # Use the Hive metastore so the store persists across CLI invocations.
    spark = build_session({"spark.sql.catalogImplementation": "hive"})
    try:
        result_df = _run_command(args, VectorStore(spark, args.store, args.root))
    except VicinageError as error:
        parser.exit(1, f"error: {error}\n")
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.show, truncate=False)


def _run_command(args: argparse.Namespace, store: VectorStore) -> DataFrame | None:
    embedder = _build_embedder(args, store.spark)
    match args.command:
        case "create" | None:
            api.create_collections(store)
        case "reset":
            api.reset_collection(args.collection, store)
        case "reset-store":
            api.reset_database(store)
        case "describe":
            return store.describe()
        case "index":
            _INDEXERS[args.collection](
                args.source, store, embedder, commits=args.commits
            )
        case "index-database":
            database = Database(args.url)
            api.index_cards_in_database(
                args.catalogue, database, args.table, store, embedder
            )
        case "search":
            return api.search(args.collection, args.text, args.limit, store, embedder)
        case "search-cards":
            return api.search_cards(
                args.catalogue, args.text, args.limit, store, embedder
            )
        case "related":
            return api.related_terms(args.text, args.link_prefix, store, embedder)
        case "dump":
            write_dump(store.collection(args.collection).snapshot(), args.folder)
        case "restore":
            restore(store, args.folder)
        case "compact":
            store.collection(args.collection).compact()
        case "query":
            return all_queries()[args.name](store.spark, args.data_dir)
    return None


def _build_embedder(args: argparse.Namespace, spark: SparkSession) -> Embedder:
    if args.endpoint:
        return ServiceEmbedder(
            args.endpoint, args.model, args.dimension, args.request_size
        )
    if args.onnx:
        return OnnxEmbedder.distribute(spark, args.onnx, dimension=args.dimension)
    if args.latent:
        return load_latent(spark, args.latent)
    return HashingEmbedder(args.dimension)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "vicinage", description="Embed text and search it on Spark."
    )
    parser.add_argument(
        "--store", default=DEFAULT_STORE, help="the store's database name"
    )
    parser.add_argument("--root", help="where a new store keeps its files")
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=100, help="rows to print without --output"
    )

    model_group = parser.add_argument_group("model (feature hashing by default)")
    backend_group = model_group.add_mutually_exclusive_group()
    backend_group.add_argument("--endpoint", help="the URL of an embedding service")
    backend_group.add_argument(
        "--onnx", help="a folder with model.onnx and tokenizer.json"
    )
    backend_group.add_argument(
        "--latent", help="the folder of a model that was trained on a corpus"
    )
    model_group.add_argument("--model", help="the model's name at the service")
    model_group.add_argument(
        "--request-size", type=int, default=ServiceEmbedder.request_size
    )
    model_group.add_argument("--dimension", type=int, default=DEFAULT_DIMENSION)

    subparsers = parser.add_subparsers(dest="command", metavar="command")

    def add_command(
        name: str, summary: str, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("create", "create the missing collections (the default)")
    add_command("reset", "drop one collection and create it empty", "collection")
    add_command("reset-store", "drop the whole store and create it empty")
    add_command("describe", "list the store's tables")
    index_parser = add_command(
        "index", "add the new rows of a source to its collection"
    )
    index_parser.add_argument("collection", choices=_INDEXERS)
    index_parser.add_argument("source")
    index_parser.add_argument(
        "--commits", type=int, help="make the work durable in this many parts"
    )
    add_command(
        "index-database", "add new cards to a JDBC table", "catalogue", "url", "table"
    )
    for search_parser in (
        add_command("search", "search one collection", "collection", "text"),
        add_command(
            "search-cards", "search the cards in both views", "catalogue", "text"
        ),
    ):
        search_parser.add_argument("limit", type=int, nargs="?", default=DEFAULT_HITS)
    related_parser = add_command(
        "related", "find an article and the terms nearest to it", "text"
    )
    related_parser.add_argument("--link-prefix", default=LINK_PREFIX)
    add_command("dump", "export a collection as text files", "collection", "folder")
    add_command("restore", "replace a collection by a dump", "folder")
    add_command("compact", "gather a collection's commits into one", "collection")
    query_parser = add_command("query", "run a job on a folder of Parquet tables")
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query_parser.add_argument("data_dir")
    return parser
