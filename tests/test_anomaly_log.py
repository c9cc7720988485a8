"""The anomaly log only ever appends, and a rerun with the same logging time adds nothing."""

import os

from lotflow.operators import trace as T
from lotflow.sources import anomaly_log as A
from lotflow.sources.stages import load_stages
from tests.conftest import data_root


def test_rerun_adds_no_second_copy_and_new_time_appends(spark, tmp_path):
    s = load_stages(spark, os.path.join(data_root(), "sf0.001"))
    flags = T.flag_hops(s).cache()
    path = str(tmp_path / "log")
    first = T.anomaly_log_rows(flags, "2025-07-01 00:00:00")
    A.append_anomalies(first, path)
    n = A.read_anomaly_log(spark, path).count()
    A.append_anomalies(T.anomaly_log_rows(flags, "2025-07-01 00:00:00"), path)
    assert A.read_anomaly_log(spark, path).count() == n == first.count() > 0
    A.append_anomalies(T.anomaly_log_rows(flags, "2025-07-02 00:00:00"), path)
    log = A.read_anomaly_log(spark, path)
    assert log.count() == 2 * n and log.select("anomaly_id").distinct().count() == 2 * n
    assert A.recent_anomalies(log, 100).count() == min(100, 2 * n)
