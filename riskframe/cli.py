"""Run one of the library's jobs on a folder of tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskframe.models.presets import PRESETS
from riskframe.operators.cohort import CohortRules
from riskframe.operators.quality import STANDARD_RULES, QualityRules
from riskframe.plans.audit import run_audit
from riskframe.plans.evaluate import run_evaluation
from riskframe.plans.explain import run_explanation, run_shap
from riskframe.plans.predict import run_prediction
from riskframe.plans.profile import run_profile
from riskframe.plans.promote import run_promotion, with_promoted_model
from riskframe.plans.quality import run_quality_check
from riskframe.plans.recalibrate import run_recalibration
from riskframe.plans.site_effects import DIAGNOSIS, run_site_effects
from riskframe.plans.study import results_of, run_study
from riskframe.plans.train import (
    DEFAULT_OPTIONS,
    TUNED,
    TrainingOptions,
    run_training,
    run_tuning,
)
from riskframe.queries.catalogue import analyses
from riskframe.session import build_session
from riskframe.sources.inputs import TABLES, InputTables
from riskframe.sources.run_folder import RunFolder
from riskframe.sources.spec_files import read_specs
from riskframe.sources.tables import write_csv
from riskframe.streaming import cohort, ingest, monitors, scoring
from riskframe.streaming.runner import MAX_BATCH_BYTES, read_parquet_stream


def _parse_table_location(text: str) -> tuple[str, str]:
    table, _, location = text.partition("=")
    if table not in TABLES or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=LOCATION with one of {', '.join(TABLES)}"
        )
    return table, location


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--data",
        metavar="FOLDER",
        help="folder with the tables, as NAME.parquet or NAME.csv",
    )
    add(
        "--table",
        type=_parse_table_location,
        action="append",
        default=[],
        metavar="NAME=LOCATION",
        help="a table that lies elsewhere; table:NAME reads it from the catalog",
    )
    add(
        "--stay-schema",
        type=Path,
        metavar="FILE",
        help="column types of CSV stays, as DDL",
    )
    add("--output", required=True, help="where the results are written")


def _add_cohort_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--keep-children", action="store_true", help="keep stays of patients under 18")
    add("--keep-later-stays", action="store_true", help="keep all stays of a patient")
    add(
        "--min-stay-hours", type=float, help="drop stays with less time before the unit"
    )


def _add_spec_options(parser: argparse.ArgumentParser, preset: str) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--preset", choices=PRESETS, default=preset, help="standard models to fit"
    )
    group.add_argument(
        "--spec-dir", metavar="FOLDER", help="folder of model specification files"
    )


def _add_training_options(parser: argparse.ArgumentParser, preset: str) -> None:
    _add_spec_options(parser, preset)
    add = parser.add_argument
    add(
        "--include-model",
        action="append",
        default=[],
        metavar="NAME",
        help="fit only these",
    )
    add(
        "--exclude-feature",
        action="append",
        default=[],
        metavar="NAME",
        help="leave these out",
    )
    add(
        "--folds",
        type=int,
        default=DEFAULT_OPTIONS.folds,
        help="folds that measure quality",
    )
    add(
        "--inner-folds",
        type=int,
        default=DEFAULT_OPTIONS.inner_folds,
        help="folds of a search",
    )
    add("--seed", type=int, default=DEFAULT_OPTIONS.seed, help="seed of the folds")


def _add_model_options(parser: argparse.ArgumentParser, by_name: bool = True) -> None:
    add = parser.add_argument
    add(
        "--run",
        metavar="FOLDER",
        help="use the models, scores and predictions of this run",
    )
    add("--tuned", action="store_true", help="use the run's tuned models")
    add("--promoted", action="store_true", help="use the model that the run promoted")
    if by_name:
        add(
            "--model",
            action="append",
            default=[],
            metavar="NAME",
            help="use only these models",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskframe", description=__doc__)
    parser.set_defaults(
        keep_children=False, keep_later_stays=False, min_stay_hours=None, run=None
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        _add_input_options(subparser)
        if name not in ("predict", "recalibrate", "stream"):
            _add_cohort_options(subparser)
        return subparser

    add_job(
        "quality", "find contradictory, impossible and extreme values"
    ).add_argument(
        "--fence",
        type=float,
        default=STANDARD_RULES.fence,
        help="in interquartile ranges",
    )
    add_job("profile", "describe the cohort")
    _add_training_options(
        add_job("train", "cross-validate, refit, save and predict"), "logistic"
    )
    _add_training_options(
        add_job("tune", "train with a nested grid search"), "logistic"
    )
    _add_model_options(add_job("predict", "write one saved model's prediction file"))
    _add_model_options(
        add_job("evaluate", "compare out-of-fold scores with the benchmark")
    )
    _add_model_options(
        add_job("recalibrate", "correct predicted risks by the out-of-fold scores")
    )
    for explain_parser in (
        add_job("explain", "rank features and explain four cases"),
        add_job("shap", "write Shapley values for four cases"),
    ):
        _add_model_options(explain_parser)
        explain_parser.add_argument(
            "--sample-size", type=int, help="use this many stays, not all"
        )
    _add_model_options(
        add_job("audit", "check models, scores and predictions"), by_name=False
    )
    _add_training_options(
        add_job("study", "profile, train, evaluate, explain and audit"), "final"
    )
    _add_spec_options(
        add_job("promote", "release the best of the new and the saved models"), "final"
    )
    sites_parser = add_job(
        "sites", "compare hospitals and diagnoses beyond a saved model's risk"
    )
    sites_parser.add_argument(
        "--diagnosis", default=DIAGNOSIS, metavar="COLUMN", help="diagnosis codes"
    )
    _add_model_options(sites_parser)
    stream_parser = add_job("stream", "keep a table current as files arrive")
    stream_parser.add_argument(
        "kind", choices=("ingest", "cohort", "score", "thresholds", "metrics")
    )
    stream_parser.add_argument(
        "--source", required=True, help="where files arrive: Parquet, or CSV"
    )
    stream_parser.add_argument(
        "--every", help="time between batches; without it, stop when caught up"
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, default=MAX_BATCH_BYTES, help="most input per batch"
    )
    stream_parser.add_argument(
        "--buckets", type=int, default=cohort.BUCKETS, help="of a new cohort table"
    )
    _add_model_options(stream_parser)
    analysis_parser = subparsers.add_parser(
        "analysis", help="write the result of a ready-made analysis"
    )
    analysis_parser.add_argument("name", nargs="?", choices=analyses(), metavar="NAME")
    analysis_parser.add_argument(
        "--list", action="store_true", help="list the analyses instead"
    )
    analysis_parser.add_argument(
        "--data", metavar="FOLDER", help="folder with the tables"
    )
    analysis_parser.add_argument("--output", help="where the result is written, as CSV")
    return parser


def _load_inputs(spark: SparkSession, args: argparse.Namespace) -> InputTables:
    rules = CohortRules(
        adults_only=not args.keep_children,
        first_stay_only=not args.keep_later_stays,
        require_min_stay=args.min_stay_hours is not None,
        min_stay_hours=args.min_stay_hours or 0.0,
    )
    inputs = InputTables(spark, args.data, dict(args.table), rules=rules)
    if args.stay_schema:
        inputs = replace(
            inputs, stay_schema=StructType.fromDDL(args.stay_schema.read_text())
        )
    if args.run and args.promoted:
        return with_promoted_model(inputs, args.run)
    if args.run:
        return results_of(
            inputs, RunFolder(spark, args.run, TUNED if args.tuned else "")
        )
    return inputs


def _get_model_name(args: argparse.Namespace) -> str | None:
    if len(args.model) > 1:
        raise ValueError("This job takes a single model")
    return args.model[0] if args.model else None


def _start_stream(inputs: InputTables, args: argparse.Namespace) -> StreamingQuery:
    if args.kind == "ingest":
        schema = inputs.stay_schema if args.stay_schema else inputs.stays.schema
        lines_df = ingest.read_line_stream(
            inputs.spark, args.source, schema, args.batch_bytes
        )
        return ingest.start_ingest(lines_df, schema, args.output, args.every)
    stream_df = read_parquet_stream(
        inputs.spark, args.source, batch_bytes=args.batch_bytes
    )
    match args.kind:
        case "cohort":
            return cohort.start_cohort_upsert(
                stream_df, args.output, args.every, buckets=args.buckets
            )
        case "thresholds":
            return monitors.start_threshold_monitor(stream_df, args.output, args.every)
        case "metrics":
            return monitors.start_metrics_monitor(stream_df, args.output, args.every)
    model = inputs.model(_get_model_name(args))
    return scoring.start_scoring(stream_df, model, args.output, every=args.every)


def _run_job(inputs: InputTables, args: argparse.Namespace) -> DataFrame:
    match args.job:
        case "quality":
            return run_quality_check(
                inputs, args.output, QualityRules(fence=args.fence)
            )
        case "sites":
            return run_site_effects(
                inputs, args.output, _get_model_name(args), args.diagnosis
            )
        case "profile":
            return run_profile(inputs, args.output)
        case "predict":
            return run_prediction(inputs, args.output, _get_model_name(args))
        case "evaluate":
            return run_evaluation(inputs, args.output, args.model)
        case "recalibrate":
            return run_recalibration(inputs, args.output, args.model)
        case "explain":
            return run_explanation(inputs, args.output, args.model, args.sample_size)
        case "shap":
            return run_shap(inputs, args.output, args.model, args.sample_size)
        case "audit":
            return run_audit(inputs, args.output, args.run)
    specs = read_specs(args.spec_dir) if args.spec_dir else PRESETS[args.preset]
    if args.job == "promote":
        return run_promotion(inputs, args.output, specs)
    options = TrainingOptions(
        args.include_model,
        args.exclude_feature,
        args.folds,
        args.inner_folds,
        args.seed,
    )
    if args.job == "study":
        return run_study(inputs, args.output, specs, options)
    job_fn = run_tuning if args.job == "tune" else run_training
    return job_fn(inputs, args.output, specs, options)["cv_summary_metrics"]


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _run_analysis(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    if args.list:
        for name, analysis in analyses().items():
            print(f"{name}: {analysis.__doc__}")
    elif args.name and args.data and args.output:
        write_csv(analyses()[args.name](_get_spark_session(), args.data), args.output)
    else:
        parser.error("an analysis needs its NAME, --data and --output")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given on the command line; batch jobs print a preview of their main table."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job == "analysis":
        _run_analysis(parser, args)
    elif args.job == "stream":
        _start_stream(_load_inputs(_get_spark_session(), args), args).awaitTermination()
    else:
        _run_job(_load_inputs(_get_spark_session(), args), args).show(
            50, truncate=False
        )
