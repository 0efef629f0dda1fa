"""Controller views over the poll and sighting streams: rule tables, host bindings, counters.

Every job writes per-micro-batch partial aggregates (see ``changelog``) and
merges them at read time; each merge is associative, so the result is the
same however the stream is cut into batches and however often it restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.operators.sequences import even_blocks, ordered_scan
from labelflow.streaming.changelog import latest_before, read_changelog, run_micro_batches, write_once

LLDP = "0x88cc"
RULE_FIELDS = ["table_id", "priority", "cookie", "match", "instructions", "actions", "packet_count", "byte_count",
               "duration_sec", "duration_nsec"]


# ---- latest rule table per switch -------------------------------------------

def switch_snapshots(polls: DataFrame) -> DataFrame:
    """Per poll and switch: the poll's rules of that switch (rules without a switch are ignored).

    Works row by row on the poll's rule list, so it needs no state.
    """
    rules = F.filter("flows", lambda f: f["switch_id"].isNotNull())
    switches = F.array_distinct(F.transform(rules, lambda f: f["switch_id"]))
    per = F.transform(switches, lambda s: F.struct(s.alias("switch_id"),
                                                     F.filter(rules, lambda f: f["switch_id"] == s).alias("rules")))
    return polls.select("run_id", "ts_us", F.explode(per).alias("s")) \
                .select("run_id", F.col("s.switch_id").alias("switch_id"), "ts_us", F.col("s.rules").alias("rules"))


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per (run_id, switch_id) the snapshot with the greatest poll time (partial and final merge)."""
    return snapshots.groupBy("run_id", "switch_id").agg(
        F.max_by(F.struct("ts_us", "rules"), F.col("ts_us")).alias("s")) \
        .select("run_id", "switch_id", F.col("s.ts_us").alias("ts_us"), F.col("s.rules").alias("rules"))


def rule_table(latest: DataFrame) -> DataFrame:
    """One row per rule of each switch's current snapshot."""
    return latest.select("run_id", "switch_id", F.col("ts_us").alias("snapshot_ts_us"), F.explode("rules").alias("r")) \
                 .select("run_id", "switch_id", "snapshot_ts_us", *[F.col(f"r.{c}").alias(c) for c in RULE_FIELDS])


def latest_flow_table_stream(polls_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                             switch_id: str | None = None) -> DataFrame:
    spark = polls_stream.sparkSession
    run_micro_batches(polls_stream, out_dir, checkpoint_dir, lambda rows, _: latest_snapshots(switch_snapshots(rows)))
    log = read_changelog(spark, out_dir, "run_id string, switch_id string, ts_us bigint, rules " +
                         polls_stream.schema["flows"].dataType.simpleString())
    table = rule_table(latest_snapshots(log.drop("batch")))
    return table if switch_id is None else table.filter(F.col("switch_id") == switch_id)


# ---- host and port bindings --------------------------------------------------

def host_partials(rows: DataFrame) -> DataFrame:
    """Per (run_id, ip_src): latest sighting (ties by eth_src, switch_id, in_port), first, last, count."""
    return rows.filter(F.col("ip_src").isNotNull()).groupBy("run_id", "ip_src").agg(
        F.max(F.struct("ts_us", "eth_src", "switch_id", "in_port")).alias("latest"),
        F.min("ts_us").alias("first_seen_us"), F.max("ts_us").alias("last_seen_us"),
        F.count("*").alias("sightings"))


def merge_host_partials(parts: DataFrame) -> DataFrame:
    g = parts.groupBy("run_id", "ip_src").agg(
        F.max("latest").alias("latest"), F.min("first_seen_us").alias("first_seen_us"),
        F.max("last_seen_us").alias("last_seen_us"), F.sum("sightings").alias("sightings"))
    return g.select("run_id", "ip_src", F.col("latest.eth_src").alias("eth_src"),
                    F.col("latest.switch_id").alias("switch_id"), F.col("latest.in_port").alias("in_port"),
                    "first_seen_us", "last_seen_us", F.col("sightings").cast("long").alias("sightings"))


HOST_PARTIAL_SCHEMA = ("run_id string, ip_src string, latest struct<ts_us:bigint,eth_src:string,switch_id:string,"
                       "in_port:bigint>, first_seen_us bigint, last_seen_us bigint, sightings bigint")


def host_bindings_stream(sightings: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    spark = sightings.sparkSession
    run_micro_batches(sightings, out_dir, checkpoint_dir, lambda rows, _: host_partials(rows))
    return merge_host_partials(read_changelog(spark, out_dir, HOST_PARTIAL_SCHEMA).drop("batch"))


PORT_LOG_SCHEMA = "run_id string, switch_id string, eth_src string, ts_us bigint, in_port bigint"


def port_bindings(log: DataFrame) -> DataFrame:
    """Per (run_id, switch_id, eth_src): latest in_port, first sighting and port moves.

    Moves compare consecutive sightings in (ts_us, in_port) order; the
    ordered scan splits a busy MAC address over blocks of about equally many
    sightings, so one host flooding the network is not sent to a single task.
    """
    key = ["run_id", "switch_id", "eth_src"]
    order = ["ts_us", "in_port"]
    scanned = ordered_scan(even_blocks(log, key, order), key, order=order, block_col="block",
                           lags={"prev_port": F.col("in_port")})
    return scanned.groupBy(*key).agg(
        F.max(F.struct("ts_us", "in_port"))["in_port"].alias("in_port"),
        F.min("ts_us").alias("first_seen_us"),
        F.count_if(F.col("has_prev") & (F.col("prev_port") != F.col("in_port"))).alias("moves"))


def port_bindings_stream(sightings: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Sightings (LLDP left out) are logged per micro-batch; bindings are computed over the whole log,
    so late rows land in their right place in each address's sequence."""
    spark = sightings.sparkSession
    run_micro_batches(sightings, out_dir, checkpoint_dir, lambda rows, _: rows.filter(
        F.col("eth_type") != LLDP).select("run_id", "switch_id", "eth_src", "ts_us", "in_port"))
    return port_bindings(read_changelog(spark, out_dir, PORT_LOG_SCHEMA).drop("batch"))


# ---- per-minute sightings with a lateness bound ------------------------------

WINDOW_US = 60 * 1_000_000
LATENESS_US = 30 * 1_000_000
WINDOW_PARTIAL_SCHEMA = ("run_id string, ip_src string, window_start_us bigint, sightings bigint, "
                         "first_seen_us bigint, last_seen_us bigint")


def host_windows_stream(sightings: DataFrame, out_dir: str, checkpoint_dir: str,
                        window_us: int = WINDOW_US, lateness_us: int = LATENESS_US) -> DataFrame:
    """Per (run_id, ip_src, minute) sightings, dropping rows more than ``lateness_us`` behind their run.

    Each micro-batch keeps a row when its time is at most ``lateness_us``
    behind the latest time its run reached in earlier batches.  That per-run
    watermark is a small table written once per batch next to the output,
    so each batch reads one row per run, and runs recorded on different
    days never hold each other back.  A row that is on time against every
    earlier row is always kept.
    """
    spark = sightings.sparkSession
    marks_dir = out_dir.rstrip("/") + "_marks"

    def per_batch(rows: DataFrame, batch_id: int) -> DataFrame:
        marks = latest_before(spark, marks_dir, batch_id, "run_id string, _mark bigint")
        kept = rows.filter(F.col("ip_src").isNotNull()).join(F.broadcast(marks), "run_id", "left") \
                   .filter(F.col("_mark").isNull() | (F.col("ts_us") >= F.col("_mark") - lateness_us))
        new_marks = marks.unionByName(kept.groupBy("run_id").agg(F.max("ts_us").alias("_mark"))) \
                         .groupBy("run_id").agg(F.max("_mark").alias("_mark"))
        write_once(new_marks.coalesce(1), marks_dir, batch_id)
        start = (F.floor(F.col("ts_us") / F.lit(window_us)) * F.lit(window_us)).cast("long")
        return kept.groupBy("run_id", "ip_src", start.alias("window_start_us")).agg(
            F.count("*").alias("sightings"), F.min("ts_us").alias("first_seen_us"), F.max("ts_us").alias("last_seen_us"))

    run_micro_batches(sightings, out_dir, checkpoint_dir, per_batch)
    log = read_changelog(spark, out_dir, WINDOW_PARTIAL_SCHEMA)
    return log.groupBy("run_id", "ip_src", "window_start_us").agg(
        F.sum("sightings").cast("long").alias("sightings"), F.min("first_seen_us").alias("first_seen_us"),
        F.max("last_seen_us").alias("last_seen_us"))


# ---- traffic counters ---------------------------------------------------------

def counter_partials(rows: DataFrame, approx: bool = False) -> DataFrame:
    """Per run and batch: packet and byte totals, time range and the distinct keys (or their sketches)."""
    data = F.col("eth_type") != LLDP
    base = rows.groupBy("run_id").agg(
        F.count_if(data).alias("packets"), F.sum(F.when(data, F.col("length"))).alias("bytes"),
        F.min("ts_us").alias("min_ts"), F.max("ts_us").alias("max_ts"),
        F.collect_set("switch_id").alias("switches"))
    macs = F.when(data, F.concat_ws("|", "switch_id", "eth_src"))
    if approx:
        keys = rows.groupBy("run_id").agg(F.hll_sketch_agg(macs).alias("mac_sketch"),
                                          F.hll_sketch_agg("ip_src").alias("ip_sketch"))
        return base.join(keys, "run_id")
    kinds = rows.select("run_id", F.explode(F.array(
        F.struct(F.lit("mac").alias("kind"), macs.alias("key")),
        F.struct(F.lit("ip").alias("kind"), F.col("ip_src").alias("key")))).alias("k")) \
        .select("run_id", "k.kind", "k.key").filter(F.col("key").isNotNull()).distinct()
    return base.select("run_id", F.lit(None).cast("string").alias("kind"), F.lit(None).cast("string").alias("key"),
                       "packets", "bytes", "min_ts", "max_ts", "switches") \
        .unionByName(kinds.select("run_id", "kind", "key", *[F.lit(None).cast(t).alias(c) for c, t in
                     [("packets", "long"), ("bytes", "long"), ("min_ts", "long"), ("max_ts", "long"),
                      ("switches", "array<string>")]]))


def merge_counters(parts: DataFrame, approx: bool = False) -> DataFrame:
    counters = parts.groupBy("run_id").agg(
        F.sum("packets").cast("long").alias("packets"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
        ((F.max("max_ts") - F.min("min_ts")) / F.lit(1e6)).alias("elapsed_s"),
        *([F.hll_sketch_estimate(F.hll_union_agg("mac_sketch")).alias("learned_macs"),
           F.hll_sketch_estimate(F.hll_union_agg("ip_sketch")).alias("learned_ips")] if approx else []))
    switches = parts.select("run_id", F.explode("switches").alias("sw")).groupBy("run_id").agg(
        F.count_distinct("sw").alias("switches"))
    counters = counters.join(switches, "run_id", "left").withColumn(
        "switches", F.coalesce(F.col("switches"), F.lit(0)).cast("long"))
    if not approx:
        keys = parts.filter(F.col("kind").isNotNull()).select("run_id", "kind", "key").distinct() \
                    .groupBy("run_id").agg(F.count_if(F.col("kind") == "mac").alias("learned_macs"),
                                           F.count_if(F.col("kind") == "ip").alias("learned_ips"))
        counters = counters.join(keys, "run_id", "left")
    return counters.select("run_id", "packets", "bytes", "switches",
                           F.coalesce(F.col("learned_macs"), F.lit(0)).cast("long").alias("learned_macs"),
                           F.coalesce(F.col("learned_ips"), F.lit(0)).cast("long").alias("learned_ips"), "elapsed_s")


def traffic_counters_stream(sightings: DataFrame, out_dir: str, checkpoint_dir: str, approx: bool = False) -> DataFrame:
    spark = sightings.sparkSession
    run_micro_batches(sightings, out_dir, checkpoint_dir, lambda rows, _: counter_partials(rows, approx))
    return merge_counters(spark.read.parquet(out_dir).drop("batch"), approx)
