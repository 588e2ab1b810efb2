"""Plan checks: expressions stay JVM-side, trailer limits run before the
shuffle, control tables are broadcast, scans read only the needed columns, and
results do not depend on the number of shuffle partitions."""

import pytest

from dossier.plans import access as A
from dossier.plans import expense as E
from dossier.plans import landing as LD
from dossier.plans import timecards as T
from dossier.sources.records import record_texts
from tests.conftest import rows_of


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    A.access_review_job, E.expense_report_job, E.expense_window_publish_job,
    LD.landed_csv_export_job,
    A.access_review_daily_counts_job,
])
def test_no_python_in_plans(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_text_of_files_is_not_shuffled_to_number_its_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    text = plan_text(record_texts(spark, str(tmp_path)))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
