"""Batch job that computes metrics for every company that has uploaded its exports.

Invalid folders are quarantined without blocking the others. A run overwrites the existing rows of
its input folders. Other folders are never recomputed, and are rewritten only if they share a bucket
with an input folder.
"""

from pyspark.sql import DataFrame

from tidegauge.catalog import BOARD_K, DEFAULT_WINDOW, GROSS_MARGIN
from tidegauge.folders import materialize
from tidegauge.operators import company
from tidegauge.operators.bands import TIE_TOLERANCE, validate_window
from tidegauge.operators.upload_folders import compute_folder_metrics, folder_status
from tidegauge.sinks.outputs import OutputDirectory
from tidegauge.sources.uploads import load_selected_files, parse_files


def validate_folders(uploads: DataFrame, output: OutputDirectory) -> DataFrame:
    """Write ``quarantine`` and return every folder's status, without persisting parsed records."""
    status = folder_status(uploads, parse_files(load_selected_files(uploads)))
    status = materialize(status, "folder-status", output.folder.path)
    _publish_quarantine(status, uploads, output)
    return status


def publish_folder_metrics(
    uploads: DataFrame, output: OutputDirectory, gross_margin: float = GROSS_MARGIN
) -> DataFrame:
    """Write ``quarantine``, then write each valid folder's monthly metrics to ``folder_metrics``."""
    return output.read(
        "folder_metrics",
        _compute_and_publish_metrics(uploads, output, gross_margin).schema,
    )


def publish_folder_boards(
    uploads: DataFrame,
    output: OutputDirectory,
    window: int = DEFAULT_WINDOW,
    k: float = BOARD_K,
    gross_margin: float = GROSS_MARGIN,
) -> DataFrame:
    """Publish the metrics, then write the summary of each input folder to ``folder_boards``."""
    validate_window(window)
    metrics = _compute_and_publish_metrics(uploads, output, gross_margin)
    summary = company.summary(metrics, ["folder"], k, window, tolerance=TIE_TOLERANCE)
    boards = summary.select("folder", *company.BOARD_COLUMNS)
    output.publish_part("folder_boards", boards, _distinct_folders(uploads))
    return output.read("folder_boards", boards.schema)


def _compute_and_publish_metrics(
    uploads: DataFrame, output: OutputDirectory, gross_margin: float
) -> DataFrame:
    parsed = materialize(
        parse_files(load_selected_files(uploads)), "parsed-uploads", output.folder.path
    )
    quarantined = _publish_quarantine(folder_status(uploads, parsed), uploads, output)
    metrics = compute_folder_metrics(parsed, quarantined, gross_margin)
    return output.publish_part("folder_metrics", metrics, _distinct_folders(uploads))


def _publish_quarantine(
    status: DataFrame, uploads: DataFrame, output: OutputDirectory
) -> DataFrame:
    return output.publish_part(
        "quarantine", status.filter("status != 'ok'"), _distinct_folders(uploads)
    )


def _distinct_folders(uploads: DataFrame) -> DataFrame:
    return uploads.select("folder").distinct()
