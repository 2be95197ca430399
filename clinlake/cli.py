"""Run the batch pipeline on raw files, a built-in query on Parquet tables, or a table maintenance command."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from clinlake.plans.declared import run_contract_pipeline
from clinlake.plans.medallion import run_medallion
from clinlake.plans.run_log import RunLog
from clinlake.queries import Settings, ready_made
from clinlake.run import utc_now
from clinlake.session import build_session, override_conf
from clinlake.sinks.compaction import compact
from clinlake.sinks.lake import Lake
from clinlake.sinks.retention import superseded_folders
from clinlake.sinks.tables import TARGET_FILE_BYTES


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clinlake").setLevel(logging.INFO)
    options.command(options)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in ready_made().items():
        print(f"{name:<30}{inspect.getdoc(query).splitlines()[0]}")


def _run_batch(options: argparse.Namespace) -> None:
    if options.resume and not options.run_id:
        raise SystemExit("--resume needs the --run-id of the stopped run")
    spark = build_session(master=options.master)
    original_run_date = (
        RunLog(Lake(spark, options.base_path), options.run_id).run_date()
        if options.resume
        else None
    )
    report_df = (run_contract_pipeline if options.all_rules else run_medallion)(
        spark,
        options.contracts,
        options.base_path,
        options.run_date or original_run_date or utc_now().date(),
        options.salt,
        run_id=options.run_id,
        resume=options.resume,
        max_files=options.max_files,
    )
    report_df.show(truncate=False)


def _run_query(options: argparse.Namespace) -> None:
    settings = Settings(
        run_date=options.run_date or utc_now().date(),
        salt=options.salt,
        lake_path=options.lake,
        contract_file=options.contracts,
        max_files=options.max_files,
        corporate_domains=tuple(options.corporate_domain),
        shared_accounts=tuple(options.shared_account),
    )
    result_df = ready_made()[options.name](
        build_session(master=options.master), options.data_dir, settings
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _run_compaction(options: argparse.Namespace) -> None:
    # Disable partition type inference so that a value like "007" is not rewritten as "7".
    conf = {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    spark = build_session(master=options.master)
    with override_conf(spark, conf):
        compact(
            spark.read.parquet(options.source),
            options.target,
            options.partition_by,
            options.file_bytes,
        )


def _superseded(options: argparse.Namespace) -> None:
    for folder in superseded_folders(
        build_session(master=options.master), options.base_path
    ):
        print(folder)


def _read_salt(path: str) -> str:
    try:
        salt = Path(path).read_text(encoding="utf-8").strip()
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    if not salt:
        raise argparse.ArgumentTypeError(f"{path} is empty")
    return salt


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="a Spark master URL; default: that of spark-submit"
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    # Read the salt from a file to keep it out of shell history and process listings.
    common_parser.add_argument(
        "--salt-file",
        dest="salt",
        type=_read_salt,
        required=True,
        help="holds the secret salt",
    )
    common_parser.add_argument(
        "--run-date",
        type=dt.date.fromisoformat,
        help="default: today, or that of a resumed run",
    )
    common_parser.add_argument(
        "--contracts", help="a YAML contract file; default: the standard contracts"
    )
    common_parser.add_argument(
        "--max-files", type=int, help="limits the files of each table"
    )

    parser = argparse.ArgumentParser(prog="clinlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )

    batch_parser = subparsers.add_parser(
        "batch",
        parents=[common_parser],
        help="take landed files to silver, quarantine and gold",
    )
    batch_parser.add_argument(
        "base_path", help="holds each entity's folder of files, and receives the tables"
    )
    batch_parser.add_argument("--run-id", help="names the run; default: a new id")
    batch_parser.add_argument(
        "--resume",
        action="store_true",
        help="only finish what the named run left undone",
    )
    batch_parser.add_argument(
        "--all-rules",
        action="store_true",
        help="all entities, CSV and JSON, and every declared rule",
    )
    batch_parser.set_defaults(command=_run_batch)

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="run a ready-made query"
    )
    query_parser.add_argument("name", choices=ready_made(), metavar="name")
    query_parser.add_argument("data_dir", help="holds one <table>.parquet per table")
    query_parser.add_argument(
        "--lake",
        help="receives the tables that the query stores; default: a new scratch folder",
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; default: show the first rows",
    )
    query_parser.add_argument(
        "--corporate-domain",
        action="append",
        default=[],
        help="a mail domain of the employer",
    )
    query_parser.add_argument(
        "--shared-account",
        action="append",
        default=[],
        help="an employee id that many people use",
    )
    query_parser.set_defaults(command=_run_query)

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[session_parser],
        help="copy a table into files of an even size",
    )
    compact_parser.add_argument(
        "source", help="a Parquet table, which is left as it is"
    )
    compact_parser.add_argument("target", help="a new folder")
    compact_parser.add_argument(
        "--partition-by", nargs="+", default=[], help="the table's partition columns"
    )
    compact_parser.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="default: 128 MB"
    )
    compact_parser.set_defaults(command=_run_compaction)

    superseded_parser = subparsers.add_parser(
        "superseded",
        parents=[session_parser],
        help="list the folders that can be expired",
    )
    superseded_parser.add_argument("base_path", help="a lake, or any folder in one")
    superseded_parser.set_defaults(command=_superseded)
    return parser
