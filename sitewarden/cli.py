"""Command-line interface. Each job is a subcommand whose options are generated from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from sitewarden.jobs import (
    cameras,
    cycle,
    detector_gates,
    federation,
    learning,
    messaging,
    safety,
)
from sitewarden.session import build_session
from sitewarden.streaming.cameras import InferenceStream, RecordingStream
from sitewarden.streaming.federation import (
    FreshUpdateStream,
    GateStream,
    ParamAggregatorStream,
    WeightAggregatorStream,
)
from sitewarden.streaming.job import FeedJob
from sitewarden.streaming.live_site import FullRecordingStream, LiveSiteStream
from sitewarden.streaming.messaging import (
    DatasetFusionStream,
    DiscoveryStream,
    IntakeStream,
)
from sitewarden.streaming.safety import (
    AlarmStream,
    LabelCountStream,
    LabelStream,
    SiteStatusStream,
)

BATCH_JOBS = {
    "upsert-regions": cameras.upsert_regions,
    "check-frames": cameras.check_frames,
    "run-inference": cameras.run_inference,
    "record-detections": cameras.record_detections,
    "label-and-store": safety.label_and_store,
    "site-status": safety.site_status,
    "merge-late-detections": safety.merge_late_detections,
    "align-clocks": safety.align_clocks,
    "relabel": safety.relabel,
    "recordings-to-status": safety.recordings_to_status,
    "video-to-status": safety.video_to_status,
    "alarm-telemetry": safety.alarm_telemetry,
    "ingest-messages": messaging.ingest_messages,
    "discover-peers": messaging.discover_peers,
    "publish-datasets": messaging.publish_datasets,
    "fuse-datasets": messaging.fuse_datasets,
    "roster-status": messaging.roster_status,
    "average-weights": federation.average_weights,
    "deploy-models": federation.deploy_averaged_models,
    "aggregate-params": federation.aggregate_params,
    "save-checkpoints": federation.save_checkpoints,
    "scan-annotations": federation.scan_annotations,
    "gate-models": federation.gate_models,
    "update-registry": federation.update_registry,
    "predict-validation-images": cycle.predict_validation_images,
    "gate-averages": detector_gates.gate_averages,
    "detector-cycle": detector_gates.detector_cycle,
    "weight-cycle": cycle.weight_cycle,
    "fit-scalers": learning.fit_scalers,
    "tune-nodes": learning.tune_nodes,
    "tune-pipeline": learning.tune_pipeline,
    "publish-params": learning.publish_params,
    "retune-nodes": learning.retune_nodes,
    "federated-tuning": learning.federated_tuning,
    "federated-training": learning.federated_training,
}
STREAM_JOBS = {
    "stream-inference": InferenceStream,
    "stream-recordings": RecordingStream,
    "stream-full-recordings": FullRecordingStream,
    "stream-frames-to-status": LiveSiteStream,
    "stream-labels": LabelStream,
    "stream-label-counts": LabelCountStream,
    "stream-site-status": SiteStatusStream,
    "stream-alarms": AlarmStream,
    "stream-messages": IntakeStream,
    "stream-peers": DiscoveryStream,
    "stream-datasets": DatasetFusionStream,
    "stream-fresh-updates": FreshUpdateStream,
    "stream-weights": WeightAggregatorStream,
    "stream-params": ParamAggregatorStream,
    "stream-gate": GateStream,
}


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def iso_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def importable(text: str) -> object:
    """Import and return the object referenced by ``module:attribute``."""
    try:
        return pkgutil.resolve_name(text)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# Maps a job parameter's type annotation to the parser for its option.
_ARG_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "timedelta": seconds,
    "datetime": iso_time,
    "PredictorFactory": importable,
    "Network": importable,
    "PipelineSearch": importable,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="sitewarden", description="Run one of the fleet's jobs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in {**BATCH_JOBS, **STREAM_JOBS}.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(command, job)
        if name in STREAM_JOBS:
            mode = command.add_mutually_exclusive_group()
            mode.add_argument(
                "--every",
                metavar="INTERVAL",
                help="keep running, e.g. '30 seconds'; else catch up once",
            )
            mode.add_argument(
                "--finish",
                action="store_true",
                help="catch up, then declare the feed ended",
            )
            command.add_argument(
                "--max-lag",
                type=seconds,
                metavar="SECONDS",
                help="release a silent node's results after this long",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    spark = build_session(options.pop("master"))
    try:
        if name in BATCH_JOBS:
            BATCH_JOBS[name](spark, **options)
        else:
            stream_args = [
                options.pop(option) for option in ("every", "finish", "max_lag")
            ]
            _run_stream(STREAM_JOBS[name](spark, **options), *stream_args)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog} {name}: {error}\n")


def _add_options(command: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = "--" + name.replace("_", "-")
        annotation = parameter.annotation.removesuffix(" | None")
        if annotation == "bool":
            command.add_argument(flag, action="store_true")
            continue
        arg_type = _ARG_PARSERS[annotation]
        is_required = parameter.default is parameter.empty
        command.add_argument(
            flag,
            type=arg_type,
            metavar=None if arg_type is str else arg_type.__name__.upper(),
            required=is_required,
            default=argparse.SUPPRESS,
            help=(
                None
                if is_required or parameter.default is None
                else f"default: {_format_default(parameter.default)}"
            ),
        )


def _format_default(default: object) -> object:
    if isinstance(default, timedelta):
        return default.total_seconds()
    return f"{default.__module__}:{default.__name__}" if callable(default) else default


def _run_stream(
    job: FeedJob, every: str | None, finish: bool, max_lag: timedelta | None
) -> None:
    if finish:
        job.finish()
    else:
        job.start(every, max_lag=max_lag).wait()
