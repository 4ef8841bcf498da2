"""Prepare a corpus for training. Each command reads Parquet and writes to a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from veilhouse.llm.bpe import ByteBpe
from veilhouse.llm.jaccard import drop_near_duplicates
from veilhouse.llm.language_model import LanguageModel
from veilhouse.llm.mixing import mix_sources
from veilhouse.llm.neighbours import PostingIndex
from veilhouse.llm.passages import remove_duplicate_passages
from veilhouse.llm.pii import redact_pii
from veilhouse.llm.tables import prepare_compute_heavy_scan
from veilhouse.llm.toxicity import ToxicityClassifier
from veilhouse.llm.vector_dedup import find_near_duplicate_vectors
from veilhouse.llm.warc import WebArchive, resolve_revisits
from veilhouse.session import build_session


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _read(path: str) -> DataFrame:
    return prepare_compute_heavy_scan(_get_spark().read.parquet(path))


def _fit_language(args: Namespace) -> None:
    """Train a language model on all documents and save it for score --model."""
    LanguageModel.fit(_read(args.input)).save(args.output)


def _score(args: Namespace) -> None:
    """Write each document's log10 probability under a language model."""
    if args.model:
        model = LanguageModel.load(_get_spark(), args.model)
    else:
        model = LanguageModel.fit(_read(args.train or args.input))
    model.score(_read(args.input)).write.parquet(args.output)


def _train_classifier(docs_path: str, labels_path: str) -> ToxicityClassifier:
    return ToxicityClassifier.fit(
        _read(docs_path), _get_spark().read.parquet(labels_path)
    )


def _fit_toxicity(args: Namespace) -> None:
    """Train a toxicity classifier on labelled documents and save it for detox --model."""
    _train_classifier(args.input, args.labels).save(_get_spark(), args.output)


def _detox(args: Namespace) -> None:
    """Filter out documents classified as toxic."""
    if args.model:
        classifier = ToxicityClassifier.load(_get_spark(), args.model)
    else:
        classifier = _train_classifier(args.train or args.input, args.labels)
    classifier.drop_toxic(_read(args.input), args.threshold).write.parquet(args.output)


def _dedup(args: Namespace) -> None:
    """Drop near-duplicate documents, keeping the one with the smallest id in each group."""
    drop_near_duplicates(_read(args.input), args.threshold, args.width).write.parquet(
        args.output
    )


def _dedup_passages(args: Namespace) -> None:
    """Add each document's duplicate passages and the bytes that remain after removing them."""
    remove_duplicate_passages(_read(args.input), args.min_length).write.parquet(
        args.output
    )


def _redact(args: Namespace) -> None:
    """Replace plain or obfuscated PII with a placeholder for its type."""
    redact_pii(_read(args.input)).write.parquet(args.output)


def _mix(args: Namespace) -> None:
    """Upsample or downsample each source to its target weight. Unlisted sources are dropped."""
    weights = {source: float(weight) for source, weight in args.weight}
    mixed_df = mix_sources(
        _read(args.input), weights, args.budget, args.max_rate, args.seed
    )
    mixed_df.write.parquet(args.output)


def _encode(args: Namespace) -> None:
    """Add each document's token ids."""
    tokenizer = ByteBpe.from_file(args.tokenizer, args.tokenizer_dir)
    tokenizer.encode(_read(args.input)).write.parquet(args.output)


def _decode(args: Namespace) -> None:
    """Add the text decoded from each row's token ids."""
    tokenizer = ByteBpe.from_file(args.tokenizer, args.tokenizer_dir)
    tokenizer.decode(_read(args.input)).write.parquet(args.output)


def _index(args: Namespace) -> None:
    """Build an embedding index and save it for search --indexed."""
    PostingIndex.build(_read(args.input)).save(args.output)


def _search(args: Namespace) -> None:
    """Find each query's nearest neighbours by maximum inner product."""
    if args.indexed:
        index = PostingIndex.load(_get_spark(), args.input)
    else:
        index = PostingIndex.build(_read(args.input))
    index.search(_read(args.queries), args.nearest).write.parquet(args.output)


def _group_vectors(args: Namespace) -> None:
    """Label each embedding with its near-duplicate group."""
    find_near_duplicate_vectors(_read(args.input), args.threshold).write.parquet(
        args.output
    )


def _archive(args: Namespace) -> None:
    """Write pages as WARC files with an index."""
    WebArchive(_get_spark(), args.output).write(_read(args.input))


def _fetch(args: Namespace) -> None:
    """Read matching records through the archive index, resolving revisits to full payloads."""
    archive = WebArchive(_get_spark(), args.input)
    entries_df = archive.index().where(args.where)
    records_df = resolve_revisits(
        archive.read(archive.with_originals(entries_df)), "payload"
    )
    records_df.join(entries_df, "record_id", "left_semi").write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="veilhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, inputs: str = "doc_id and text"
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument("input", help=f"a folder with {inputs}")
        command.add_argument("output", help="a new folder")
        return command

    add_command("fit-language", _fit_language)

    model_group = add_command("score", _score).add_mutually_exclusive_group()
    model_group.add_argument("--model", help="what fit-language wrote")
    model_group.add_argument(
        "--train", help="the documents to learn from (default: the input)"
    )

    command = add_command("fit-toxicity", _fit_toxicity)
    command.add_argument("--labels", required=True, help="doc_id, and toxic as 0 or 1")

    command = add_command("detox", _detox)
    model_group = command.add_mutually_exclusive_group(required=True)
    model_group.add_argument("--model", help="what fit-toxicity wrote")
    model_group.add_argument(
        "--labels", help="doc_id, and toxic as 0 or 1, to train on now"
    )
    command.add_argument(
        "--train", help="the documents that are labelled (default: the input)"
    )
    command.add_argument(
        "--threshold", type=float, default=0.5, help="the least score that goes"
    )

    command = add_command("dedup", _dedup)
    command.add_argument(
        "--threshold", type=float, default=0.8, help="the least similarity"
    )
    command.add_argument("--width", type=int, default=5, help="the words in a shingle")

    command = add_command("cut-repeats", _dedup_passages)
    command.add_argument("--min-length", type=int, default=100, metavar="BYTES")

    add_command("redact", _redact)

    command = add_command("mix", _mix, "doc_id, text and source")
    kwargs = {"nargs": 2, "action": "append", "metavar": ("SOURCE", "WEIGHT")}
    command.add_argument(
        "--weight", required=True, help="give this once for each source", **kwargs
    )
    command.add_argument(
        "--budget", type=float, default=1.0, help="words out per word in"
    )
    command.add_argument(
        "--max-rate", type=float, default=3.0, help="the most copies of a source"
    )
    command.add_argument("--seed", type=int, default=0)

    for command in add_command("encode", _encode), add_command(
        "decode", _decode, "token_ids"
    ):
        command.add_argument(
            "--tokenizer", default="byte_bpe_50k.json", help="the file's name"
        )
        command.add_argument(
            "--tokenizer-dir", help="its folder (default: $TOKENIZER_DIR)"
        )

    add_command("index", _index, "vec_id and embedding")

    command = add_command("search", _search, "vec_id and embedding")
    command.add_argument(
        "--indexed", action="store_true", help="the input is what index wrote"
    )
    command.add_argument("--queries", required=True, help="vec_id and embedding")
    command.add_argument(
        "--nearest", type=int, default=20, help="the results for each query"
    )

    command = add_command("group-vectors", _group_vectors, "vec_id and embedding")
    command.add_argument(
        "--threshold", type=float, default=0.9, help="the least cosine"
    )

    add_command("archive", _archive, "page_id, url and html")

    command = add_command("fetch", _fetch, "what archive wrote")
    command.add_argument(
        "--where", default="true", help="an SQL condition on the index"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.job(args)
