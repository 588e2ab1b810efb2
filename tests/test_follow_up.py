"""Messages, addresses, file outcomes and company groups that follow the reports."""

import datetime as dt
import tempfile

import pytest

from dossier.plans import exports, timecards
from dossier.plans.deliveries import reconciliation_workbook_job

LANDED = "folder string, file_name string, is_dir boolean, file_size long, modified_at timestamp_ntz, row_no long, cells array<string>"


def landed(spark, folder, files):
    """``files`` maps a name to its sheet rows; one without rows is an unreadable workbook."""
    rows = [(folder, name, False, 1, dt.datetime(2025, 1, 1), i + 1 if cells else None, cells)
            for name, sheet in files.items() for i, cells in enumerate(sheet or [None])]
    return spark.createDataFrame(rows, LANDED)


@pytest.mark.parametrize("job, sql", [
    (timecards.timecard_hours_summary_job, timecards.TIMECARD_HOURS_SUMMARY_SQL),
    (timecards.timecard_recipients_job, timecards.TIMECARD_RECIPIENTS_SQL),
    (exports.export_archive_schedule_job, exports.EXPORT_ARCHIVE_SCHEDULE_SQL)])
def test_matches_sql(spark, sf0001, odd_dir, compare, job, sql):
    for base in (sf0001, odd_dir):
        compare(job(spark, base), base, sql)
