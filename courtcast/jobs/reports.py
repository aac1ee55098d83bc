"""Job helpers for quarantining rejected rows and publishing summary reports."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from courtcast.models.concurrency import side_by_side
from courtcast.sources.csv import overwrite_csv, read_csv
from courtcast.sources.outputs import overwrite_parquet
from courtcast.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)


def quarantine_rows(
    df: DataFrame, reason: str, name: str, rejects_path: str | None
) -> DataFrame:
    """Write rejected rows as Parquet, log their count and location, and return the stored rows.

    Overwrites ``<rejects_path>/<name>``. Without a path, writes to a scratch folder that lasts
    until the application ends.
    """
    path = f"{rejects_path or create_scratch_folder(df.sparkSession)}/{name}"
    quarantined = overwrite_parquet(df, path)
    if count := quarantined.count():
        logger.warning("%d %s; they are listed in %s", count, reason, path)
    return quarantined


def publish_reports(
    reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each report as CSV under ``folder/<name>``, log it and return the stored tables.

    Reports must stay small regardless of input size, such as one row per fold or season. Each is
    written as a single file, sorted by its first column.
    """

    def publish(name: str) -> DataFrame:
        report, path = reports[name], f"{folder}/{name}"
        overwrite_csv(
            report.repartition(1).sortWithinPartitions(report.columns[0]), path
        )
        return read_csv(report.sparkSession, path, report.schema)

    spark = next(iter(reports.values())).sparkSession
    published = dict(
        zip(reports, side_by_side(spark, [partial(publish, name) for name in reports]))
    )
    if logger.isEnabledFor(logging.INFO):
        for name, report in published.items():
            logger.info("%s\n%s", name, report.toPandas().to_string(index=False))
    return published
