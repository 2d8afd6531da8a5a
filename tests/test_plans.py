"""Physical plans: the window reaches the scan, no Python runs, the log is read once."""

from __future__ import annotations

import contextlib
import io
import re

from odocheck import jobs
from odocheck.operators import flags, metrics, moments, windows
from odocheck.sources import readers


def formatted_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def log_scans(text: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith("Scan parquet") and "driver_history" in b]


def test_trailing_window_is_pushed_to_the_scan(spark, data_root):
    text = formatted_plan(jobs.history_trailing_extract(spark, f"{data_root}/sf0.001"))
    [scan] = log_scans(text)
    assert "GreaterThanOrEqual(create_date,2025-03-12T00:00)" in scan
    assert "LessThan(create_date,2025-03-21T00:00)" in scan
    assert "upload_date" not in scan


def test_report_lines_read_only_needed_columns(spark, data_root):
    history, _, _ = readers.read_tables(spark, f"{data_root}/sf0.001")
    lines = metrics.report_lines(flags.flag_exceptions(
        windows.filter_trailing_window(history, jobs.RUN_DATE)))
    [scan] = log_scans(formatted_plan(lines))
    schema = re.search(r"ReadSchema: (struct<.*>)", scan).group(1)
    assert schema == ("struct<user_id:bigint,event_type:string,create_date:timestamp_ntz,"
                      "physical_odometer_km:double>")


def test_report_plan_has_no_python_and_scans_log_once(spark, data_root):
    df = jobs.exception_report_trailing(spark, f"{data_root}/sf0.001")
    text = formatted_plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text
    # The log is aggregated before the numbering checkpoint; after it, no scan of the log remains.
    assert len(log_scans(text)) == 0


def test_report_lines_plan_aggregates_partially_before_the_shuffle(spark, data_root):
    history, _, _ = readers.read_tables(spark, f"{data_root}/sf0.001")
    lines = metrics.report_lines(flags.flag_exceptions(
        windows.filter_trailing_window(history, jobs.RUN_DATE)))
    text = formatted_plan(lines)
    assert re.search(r"HashAggregate.*\n.*\+- Exchange.*\n.*\+- HashAggregate", text)
    assert len(log_scans(text)) == 1


def test_upload_cutoff_is_pushed_to_the_scan(spark, data_root):
    history, _, _ = readers.read_tables(spark, f"{data_root}/sf0.001")
    logs = windows.filter_uploaded_by(windows.filter_trailing_window(history, jobs.RUN_DATE),
                                      "2025-03-20 06:00:00")
    [scan] = log_scans(formatted_plan(logs))
    assert "LessThanOrEqual(upload_date,2025-03-20T06:00)" in scan


def test_driverless_matches_deal_the_log_to_parts_by_its_size(spark, data_root, monkeypatch):
    monkeypatch.setattr(moments, "TASK_LOGS", 50)
    logs = readers.read_tables(spark, f"{data_root}/sf0.001")[0]
    text = formatted_plan(jobs.driverless_log_matches(spark, f"{data_root}/sf0.001"))
    dealt = {int(n) for n in re.findall(r"hashpartitioning\(user_id#\d+L, _minute#\d+L, (\d+)\), REPARTITION_BY_NUM", text)}
    assert dealt == {logs.count() // 50 + 1}


def test_fault_episodes_deal_the_log_to_parts_by_its_size(spark, data_root, monkeypatch):
    monkeypatch.setattr(moments, "TASK_LOGS", 50)
    logs = readers.read_tables(spark, f"{data_root}/sf0.001")[0]
    text = formatted_plan(jobs.odometer_fault_episodes(spark, f"{data_root}/sf0.001"))
    dealt = {int(n) for n in re.findall(r"hashpartitioning\(user_id#\d+L, _minute#\d+L, (\d+)\), REPARTITION_BY_NUM", text)}
    assert dealt == {logs.count() // 50 + 1}
