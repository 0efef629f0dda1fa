"""Stream jobs: their final results equal the reference statements over the whole tables,
and the flow statistics stream equals the batch table however it is cut and restarted."""

import os

import pytest
from pyspark.sql import functions as F

from labelflow.operators import reference_sql
from labelflow.plans import jobs
from labelflow.session import scratch_path
from labelflow.sources import files
from labelflow.sources.tables import load_table, table_path
from labelflow.streaming import reference_sql as stream_sql
from labelflow.streaming.changelog import stream_files, workspace
from labelflow.streaming.flow_stats import stream_flow_stats
from tests.support import assert_same_rows, data_dir, duck, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["latest_flow_table", "host_bindings", "port_bindings", "traffic_counters"])
def test_stream_final_result(spark, name, folder):
    path = data_dir(folder)
    cols, rows = duck_rows(duck(path), stream_sql(name))
    assert_same_rows(getattr(jobs, name)(spark, path), cols, rows, what=f"{name}@{folder}")


def test_approximate_counters_within_bounds(spark):
    path = data_dir("odd")
    exact = {r["run_id"]: r for r in jobs.traffic_counters(spark, path).collect()}
    for r in jobs.traffic_counters_approx(spark, path).collect():
        e = exact[r["run_id"]]
        for c in ["packets", "bytes", "switches"]:
            assert r[c] == e[c]
        assert r["elapsed_s"] == pytest.approx(e["elapsed_s"])
        for c in ["learned_macs", "learned_ips"]:
            assert abs(r[c] - e[c]) <= 0.05 * e[c]


def test_windowed_sightings_between_bounds(spark):
    """Every (run, address, minute) count lies between the rows on time (<= 30 s late against all
    earlier rows of the run, in stored order) and all rows."""
    path = data_dir("odd")
    con = duck(path)
    cols, rows = duck_rows(con, """
        WITH s AS (SELECT *, row_number() OVER () AS pos FROM read_parquet('%s/host_sightings.parquet')),
        l AS (SELECT *, max(ts_us) OVER (PARTITION BY run_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM s)
        SELECT run_id, ip_src, CAST(floor(ts_us / 60000000) * 60000000 AS BIGINT) AS w,
               count(*) FILTER (WHERE hw IS NULL OR hw - ts_us <= 30000000) AS lo, count(*) AS hi
        FROM l WHERE ip_src IS NOT NULL GROUP BY ALL""" % path)
    bounds = {(r[0], r[1], r[2]): (r[3], r[4]) for r in rows}
    got = {(r["run_id"], r["ip_src"], r["window_start_us"]): r["sightings"]
           for r in jobs.host_bindings_windowed(spark, path).collect()}
    for key, (lo, hi) in bounds.items():
        n = got.get(key, 0)
        assert lo <= n <= hi, (key, n, lo, hi)
    assert set(got) <= set(bounds)


def test_flow_stats_stream_equals_batch_across_restarts(spark):
    path = data_dir("odd")
    staging = scratch_path(spark, "test-polls")
    load_table(spark, path, "flow_polls").repartitionByRange(5, "ts_us").write.parquet(staging)
    names = [n for n in files.list_names(spark, staging) if n.endswith(".parquet")]
    landing = scratch_path(spark, "test-landing")
    out, ck = workspace(spark, "test-stream")
    schema = load_table(spark, path, "flow_polls").schema
    for step in (names[:1], names[1:3], names[3:], []):
        for n in step:
            files.rename(spark, os.path.join(staging, n), os.path.join(landing, n))
        result = stream_flow_stats(stream_files(spark, landing, schema, max_files_per_trigger=1),
                                   table_path(path, "run_phases"), out, ck)
    cols, rows = duck_rows(duck(path), reference_sql("build_flow_stats_dataset"))
    assert_same_rows(result, cols, rows, what="stream_flow_stats")
    assert len([n for n in files.list_names(spark, out) if n.startswith("batch=")]) == len(names)
