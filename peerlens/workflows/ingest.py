"""Load uploaded reports into the store, atomically per file and deduplicated by content hash."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerlens.concurrency import run_concurrently
from peerlens.operators.inventory import count_outcomes
from peerlens.sources.landing import read_uploads
from peerlens.sources.reports import ReportReader
from peerlens.storage.figures import save_run_metrics
from peerlens.storage.store import Store, add_audit_timestamps
from peerlens.workflows.assessment import Assessment, assess_uploads


def ingest(
    store: Store,
    uploads: DataFrame | str | Sequence[str],
    reader: ReportReader,
    skip_known: bool = True,
) -> DataFrame:
    """Load the uploads, log the attempts, and return each file's outcome. A bad file does not block the others.

    Rerunning after a failure at any point produces the same table and log as an uninterrupted run.
    Counts of successful, skipped and failed files are saved in the store's ``runs`` folder.

    Args:
        uploads: A landing folder, a file, a list of files, or a DataFrame as returned by ``read_uploads``.
        reader: The reader for the files' format.
        skip_known: Skip previously loaded content instead of reprocessing it.
    """
    return ingest_with_assessment(store, uploads, reader, skip_known).outcomes


def ingest_with_assessment(
    store: Store,
    uploads: DataFrame | str | Sequence[str],
    reader: ReportReader,
    skip_known: bool = True,
) -> Assessment:
    """Like ``ingest``, but return the full assessment, which ``list_rejections`` uses to find invalid rows."""
    assessment = store_records(store, uploads, reader, skip_known)
    _, counts = run_concurrently(
        lambda: store.upload_log.append(add_audit_timestamps(assessment.log_entries)),
        count_outcomes(assessment.outcomes).first,
    )
    save_run_metrics(store.spark, store.path, "ingest", counts.asDict())
    return assessment


def store_records(
    store: Store,
    uploads: DataFrame | str | Sequence[str],
    reader: ReportReader,
    skip_known: bool = True,
) -> Assessment:
    """Run the first phase of ``ingest``: append all successful files' rows in one write, without updating the log."""
    store.create()
    if not isinstance(uploads, DataFrame):
        uploads = read_uploads(store.spark, uploads)
    assessment = assess_uploads(
        uploads, reader, store.entity_year.read(), store.upload_log.read(), skip_known
    )
    store.entity_year.append(add_audit_timestamps(assessment.new_records))
    return assessment
