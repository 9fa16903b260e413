"""The command line: the nine questions, the rating model, stored tables, streams and reports."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hostlens.functions.syslog import DEFAULT_USER
from hostlens.jobs.anonymization import (
    write_anonymized_logs,
    read_anonymized,
    read_mapping,
    deanonymize_pseudonyms,
)
from hostlens.jobs.incremental import IncrementalSessionCounts
from hostlens.jobs.modelling import fit_and_score
from hostlens.jobs.questions import QUESTIONS, run_all_questions, run_question
from hostlens.jobs.rating_store import RatingStore
from hostlens.operators.anonymize import WHOLE_WORD_RULE
from hostlens.operators.errors import DEFAULT_TOP_K
from hostlens.operators.pseudonyms import fleet_mapping, user_mapping
from hostlens.operators.training import SOLVERS, AlsSettings
from hostlens.plans.scratch import scratch_scope
from hostlens.queries import errors, hosts, live, privacy, ratings, sessions, training
from hostlens.session import build_session
from hostlens.sources.log_files import (
    SCAN_ORDER,
    LogPaths,
    group_paths_by_host,
    scan_logs,
)
from hostlens.sources.models import FactorModel
from hostlens.sources.rating_files import scan_rating_files
from hostlens.sources.tables import read_table, stream_table
from hostlens.sources.wildcards import count_matching_lines, expand_wildcards
from hostlens.streaming.counters import ErrorAlerts, HostCounters, TopErrors
from hostlens.streaming.lines import AnonymizedLines, UniqueLines
from hostlens.streaming.model_error import DailyModelError
from hostlens.streaming.sessions import OpenSessions, SecondHostAlerts

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (hosts, sessions, errors, privacy, ratings, training, live)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

LOG_STREAMS = {
    "host-counters": HostCounters,
    "top-errors": TopErrors,
    "error-alerts": ErrorAlerts,
    "open-sessions": OpenSessions,
    "second-host-alerts": SecondHostAlerts,
    "unique-lines": UniqueLines,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = build_session(dict(options.conf))
    try:
        with scratch_scope(spark):
            result = options.run(spark, options)
            if options.save:
                result.write.parquet(options.save)
                result = spark.read.parquet(options.save)
            result.show(options.rows, truncate=False)
    except (ValueError, AnalysisException) as exc:
        parser.error(str(exc))


def _question(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_question(
        spark,
        options.number,
        _resolve_log_paths(spark, options),
        options.output,
        options.user,
        options.top,
    )


def _all_questions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_all_questions(
        spark,
        _resolve_log_paths(spark, options),
        options.output,
        options.user,
        options.top,
    )


def _anonymize(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    logs = scan_logs(spark, _resolve_log_paths(spark, options))
    mapping = fleet_mapping(logs) if options.fleet_wide else user_mapping(logs)
    write_anonymized_logs(logs, mapping, WHOLE_WORD_RULE, options.output, SCAN_ORDER)
    return read_anonymized(spark, options.output)


def _mapping(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.count_lines:
        return deanonymize_pseudonyms(spark, options.output, options.hosts).orderBy(
            "host", "user_name"
        )
    return read_mapping(spark, options.output, options.hosts).orderBy(
        "host", "user_index"
    )


def _match(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return count_matching_lines(spark, options.folder, options.patterns).orderBy(
        "pattern", "path"
    )


def _fit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = AlsSettings(
        options.rank, options.iterations, options.reg, options.seed, options.solver
    )
    return fit_and_score(
        spark, _resolve_input_paths(spark, options), options.output, settings
    )


def _count_sessions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    counts = IncrementalSessionCounts(spark, options.store)
    counts.add_files(_resolve_log_paths(spark, options))
    return counts.read()


def _merge_ratings(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = RatingStore(spark, options.store)
    store.merge(scan_rating_files(spark, _resolve_input_paths(spark, options)))
    return store.read()


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    data_dir, table = options.data_dir, "host_logs"
    if options.name == "model-error":
        job = DailyModelError(spark, options.store, FactorModel.load(spark, data_dir))
        table = "ratings"
    elif options.name == "anonymized-lines":
        job = AnonymizedLines(spark, options.store)
        job.dictionary.extend(read_table(spark, data_dir, table))
    else:
        job = LOG_STREAMS[options.name](spark, options.store)
    job.start(
        stream_table(spark, data_dir, table, options.files_per_batch), options.interval
    ).awaitTermination()
    return job.result()


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return REPORTS[options.name](spark, options.data_dir)


def _resolve_input_paths(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    return _expand_globs(spark, options.paths) if options.glob else options.paths


def _expand_globs(spark: SparkSession, patterns: Sequence[str]) -> list[str]:
    return sorted(
        {file for files in expand_wildcards(spark, patterns).values() for file in files}
    )


def _resolve_log_paths(spark: SparkSession, options: argparse.Namespace) -> LogPaths:
    if options.glob:
        matches = expand_wildcards(spark, options.paths)
        paths = {
            host: matches[path]
            for host, (path,) in group_paths_by_host(list(matches)).items()
        }
    else:
        paths = group_paths_by_host(options.paths)
    for host, path in options.host:
        paths.setdefault(host, []).extend(
            _expand_globs(spark, [path]) if options.glob else [path]
        )
    if not paths:
        raise ValueError("give at least one log file or folder")
    return paths


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {"type": _assignment, "action": "append", "default": []}
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **key_value_kwargs
    )
    common_args.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to show"
    )
    common_args.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new Parquet table"
    )
    file_args = argparse.ArgumentParser(add_help=False)
    file_args.add_argument(
        "--glob",
        action="store_true",
        help="expand wildcards in paths instead of taking them literally",
    )
    log_args = argparse.ArgumentParser(add_help=False, parents=[file_args])
    log_args.add_argument(
        "paths", nargs="*", help="one log file or folder per host, named after the host"
    )
    log_args.add_argument(
        "--host",
        metavar="NAME=PATH",
        help="a log file or folder of the named host",
        **key_value_kwargs,
    )
    question_args = argparse.ArgumentParser(add_help=False)
    question_args.add_argument(
        "--user", default=DEFAULT_USER, help="the user of question 2"
    )
    question_args.add_argument(
        "--top",
        type=int,
        default=DEFAULT_TOP_K,
        help="the number of errors in question 6",
    )

    parser = argparse.ArgumentParser(prog="hostlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        summary: str,
        *parents: argparse.ArgumentParser,
        details: str = "",
    ):
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=f"{summary}\n\n{details}",
            parents=[common_args, *parents],
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    questions_help = "\n".join(
        f"{number}  {text}" for number, text in QUESTIONS.items()
    )
    question_cmd = add_command(
        "question",
        _question,
        "answer one of the nine questions",
        log_args,
        question_args,
        details=questions_help,
    )
    question_cmd.add_argument(
        "-q", "--number", type=int, choices=QUESTIONS, required=True
    )
    question_cmd.add_argument(
        "--output", help="the folder for the rewritten logs of question 9"
    )

    all_questions_cmd = add_command(
        "all-questions",
        _all_questions,
        "answer all nine questions in one run",
        log_args,
        question_args,
    )
    all_questions_cmd.add_argument(
        "--output",
        required=True,
        help="the folder for the answers and the rewritten logs",
    )

    anonymize_cmd = add_command(
        "anonymize",
        _anonymize,
        "replace every whole user name by a pseudonym",
        log_args,
    )
    anonymize_cmd.add_argument(
        "--output",
        required=True,
        help="the folder for the rewritten logs and the dictionary",
    )
    anonymize_cmd.add_argument(
        "--fleet-wide", action="store_true", help="use one dictionary for all hosts"
    )

    mapping_cmd = add_command(
        "mapping", _mapping, "show the dictionary that was saved with rewritten logs"
    )
    mapping_cmd.add_argument(
        "output", help="the output folder of question 9, all-questions or anonymize"
    )
    mapping_cmd.add_argument(
        "hosts", nargs="*", help="the hosts to show; all by default"
    )
    mapping_cmd.add_argument(
        "--count-lines",
        action="store_true",
        help="count the saved lines that hold each pseudonym",
    )

    match_cmd = add_command(
        "match",
        _match,
        "show the files that wildcard paths take, with their numbers of lines",
    )
    match_cmd.add_argument(
        "folder", help="the folder that the patterns start from, taken literally"
    )
    match_cmd.add_argument(
        "patterns",
        nargs="+",
        help="relative paths that may hold *, ?, [0-4] and {web,db}",
    )

    fit_cmd = add_command(
        "fit",
        _fit,
        "train a factor model on rating files and report its error",
        file_args,
    )
    fit_cmd.add_argument(
        "paths", nargs="+", help="tab-separated rating files or folders of them"
    )
    fit_cmd.add_argument(
        "--output",
        required=True,
        help="the folder for the model, its metrics and invalid lines",
    )
    fit_cmd.add_argument("--rank", type=int, default=AlsSettings.rank)
    fit_cmd.add_argument("--iterations", type=int, default=AlsSettings.iterations)
    fit_cmd.add_argument(
        "--reg", type=float, default=AlsSettings.reg, help="the penalty per rating"
    )
    fit_cmd.add_argument("--seed", type=int, default=AlsSettings.seed)
    fit_cmd.add_argument(
        "--solver",
        choices=SOLVERS,
        default=AlsSettings.solver,
        help="sums copes with very hot ids",
    )

    count_sessions_cmd = add_command(
        "count-sessions",
        _count_sessions,
        "add new log files to the stored session counts",
        log_args,
    )
    count_sessions_cmd.add_argument(
        "--store",
        required=True,
        help="the folder that keeps the counts from run to run",
    )

    merge_ratings_cmd = add_command(
        "merge-ratings",
        _merge_ratings,
        "merge rating files into the stored current ratings",
        file_args,
    )
    merge_ratings_cmd.add_argument(
        "paths",
        nargs="+",
        help="tab-separated rating files; later names override earlier ones",
    )
    merge_ratings_cmd.add_argument(
        "--store",
        required=True,
        help="the folder that keeps the ratings from run to run",
    )

    stream_cmd = add_command(
        "stream",
        _stream,
        "keep a table current as files are added to a folder of Parquet tables",
    )
    stream_cmd.add_argument(
        "name", choices=[*LOG_STREAMS, "anonymized-lines", "model-error"]
    )
    stream_cmd.add_argument("data_dir")
    stream_cmd.add_argument(
        "--store",
        required=True,
        help="the folder for the table and the stream's checkpoint",
    )
    stream_cmd.add_argument(
        "--interval",
        help="run for ever with this pause, such as '1 minute', instead of catching up",
    )
    stream_cmd.add_argument("--files-per-batch", type=int)

    reports_help = "\n".join(
        f"{name}\n    {inspect.getdoc(function)}" for name, function in REPORTS.items()
    )
    report_cmd = add_command(
        "report",
        _report,
        "run a ready-made report on a folder of Parquet tables",
        details=reports_help,
    )
    report_cmd.add_argument("name", choices=REPORTS, metavar="name")
    report_cmd.add_argument("data_dir")
    return parser
