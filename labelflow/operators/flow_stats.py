"""Switch counter polls -> the labelled flow-statistics table, and poll audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.operators.labels import binary_label, drop_labels, label_by_timeline
from labelflow.operators.sequences import ordered_scan
from labelflow.schemas import FLOW_STAT_COLUMNS

# Match text holds in_port, eth_src and eth_dst in this order, or none of them is taken.
MATCH_PATTERN = r"'in_port': (\d+).*'eth_src': '([0-9a-fA-F:]+)'.*'eth_dst': '([0-9a-fA-F:]+)'"
PORT_PATTERN = r"port=(\d+)"


def parse_flow_rules(match: Column, actions: Column) -> dict[str, Column]:
    """in_port, eth_src, eth_dst from the match text (all or none) and the first output port."""
    found = match.rlike(MATCH_PATTERN)
    return {
        "in_port": F.when(found, F.regexp_extract(match, MATCH_PATTERN, 1).try_cast("decimal(20,0)")).cast("long"),
        "eth_src": F.when(found, F.regexp_extract(match, MATCH_PATTERN, 2)),
        "eth_dst": F.when(found, F.regexp_extract(match, MATCH_PATTERN, 3)),
        "out_port": F.when(actions.rlike(PORT_PATTERN),
                           F.regexp_extract(actions, PORT_PATTERN, 1).try_cast("decimal(20,0)")).cast("long"),
    }


def flow_rates(packets: Column, bytes_: Column, sec: Column, nsec: Column) -> dict[str, Column]:
    """Lifetime averages of a rule: size per packet, packets and bytes per second (0 without divisor)."""
    d = sec + nsec / F.lit(1e9)
    return {
        "avg_pkt_size": F.when(packets > 0, bytes_ / packets).otherwise(F.lit(0.0)),
        "pkt_rate": F.when(d > 0, packets / d).otherwise(F.lit(0.0)),
        "byte_rate": F.when(d > 0, bytes_ / d).otherwise(F.lit(0.0)),
    }


def explode_polls(polls: DataFrame) -> DataFrame:
    """One row per rule per poll; an empty or null list gives one placeholder row
    with null identifiers and zero counters and rates."""
    rows = polls.select("run_id", "ts_us", F.explode_outer("flows").alias("f"))
    f = F.col("f")
    counters = {c: F.coalesce(f[c], F.lit(0)).cast("long") for c in
                ["packet_count", "byte_count", "duration_sec", "duration_nsec"]}
    rules = parse_flow_rules(f["match"], F.coalesce(f["actions"], f["instructions"]))
    out = rows.select(
        "run_id", "ts_us", (F.col("ts_us") / F.lit(1e6)).alias("timestamp"),
        f["switch_id"].alias("switch_id"), f["table_id"].alias("table_id"), f["cookie"].alias("cookie"),
        f["priority"].alias("priority"), *[v.alias(k) for k, v in rules.items()],
        *[v.alias(k) for k, v in counters.items()])
    rates = flow_rates(F.col("packet_count").cast("double"), F.col("byte_count").cast("double"),
                       F.col("duration_sec").cast("double"), F.col("duration_nsec").cast("double"))
    return out.withColumns(rates)


def build_flow_stats_dataset(polls: DataFrame, phases: DataFrame) -> DataFrame:
    """The labelled 18-column flow-statistics table (plus run_id).

    Labels come from the run's phases at the poll time; cooldown and unknown
    rows are dropped, null labels stay.  Repeated polls give repeated rows.
    """
    rows = explode_polls(polls)
    labelled = label_by_timeline(rows, phases, F.col("ts_us"))
    labelled = drop_labels(labelled)
    labelled = labelled.withColumn("Label_binary", binary_label(F.col("Label_multi")))
    return labelled.select("run_id", *FLOW_STAT_COLUMNS)


def poll_health(polls: DataFrame) -> DataFrame:
    """Per run: answered and non-empty polls, rule rows, rules per non-empty poll, distinct rules.

    Distinct rules are distinct (cookie, priority, match) with null as a
    value; counted from a per-run de-duplication, never per poll.
    """
    n_rules = F.coalesce(F.size("flows"), F.lit(0))
    n_rules = F.when(n_rules < 0, 0).otherwise(n_rules)
    per_run = polls.groupBy("run_id").agg(
        F.count("*").alias("polls"),
        F.count_if(n_rules > 0).alias("non_empty"),
        F.sum(n_rules).cast("long").alias("rule_rows"))
    rules = polls.select("run_id", F.explode("flows").alias("f")) \
                 .select("run_id", F.col("f.cookie").alias("c"), F.col("f.priority").alias("p"), F.col("f.match").alias("m")) \
                 .distinct().groupBy("run_id").agg(F.count("*").alias("distinct_rules"))
    out = per_run.join(rules, on="run_id", how="left")
    return out.select(
        "run_id", "polls", "non_empty",
        F.when(F.col("polls") > 0, F.col("non_empty") / F.col("polls") * 100.0).otherwise(0.0).alias("non_empty_pct"),
        "rule_rows",
        F.when(F.col("non_empty") > 0, F.col("rule_rows") / F.col("non_empty")).otherwise(0.0).alias("mean_rules"),
        F.coalesce("distinct_rules", F.lit(0)).cast("long").alias("distinct_rules"))


def empty_poll_streaks(polls: DataFrame, phases: DataFrame, every: int = 30) -> DataFrame:
    """Flag every ``every``-th consecutive empty poll of a run, with its phase.

    A poll's streak is its position in the run minus the position of the
    run's last non-empty poll up to it.  Both come from ordered scans over
    (run, time bucket), so a run with a very long recording is spread over
    many tasks rather than sent to one.
    """
    empty = F.coalesce(F.size("flows"), F.lit(0)) <= 0
    p = polls.select("run_id", "ts_us", empty.alias("is_empty"), F.monotonically_increasing_id().alias("tie"))
    order = ["ts_us", "tie"]
    p = ordered_scan(p, ["run_id"], order=order, sums={"pos": F.lit(1)})
    p = ordered_scan(p.drop("has_prev"), ["run_id"], order=order, carries={
        "last_full": (F.when(~F.col("is_empty"), F.col("pos")), True)})
    p = p.withColumn("streak", F.col("pos") - F.coalesce(F.col("last_full"), F.lit(0)))
    flagged = p.filter(F.col("is_empty") & (F.col("streak") % every == 0) & (F.col("streak") > 0))
    labelled = label_by_timeline(flagged, phases, F.col("ts_us"), label_col="phase")
    return labelled.select("run_id", "ts_us", F.col("streak").cast("long"), "phase")


RULE_KEY = ["run_id", "switch_id", "table_id", "cookie", "priority", "in_port", "eth_src", "eth_dst", "out_port"]


def flow_stats_deltas(flow_stats: DataFrame, key: list[str] = RULE_KEY) -> DataFrame:
    """Per rule reading: packets and bytes added since the rule's previous distinct reading, and the rates.

    Counters are lifetime totals that refresh every few seconds, so the
    table repeats each reading many times; repeats are dropped first, then
    each reading is compared with the previous one of the same rule in
    (timestamp, packet_count, byte_count, label) order.  A counter that went down
    (the rule was re-installed) starts again from its own value.  Placeholder
    rows of empty polls (no switch) are skipped.  The ordered scan splits a
    busy rule over time buckets.
    """
    readings = flow_stats.filter(F.col("switch_id").isNotNull()) \
        .select(*key, "timestamp", "packet_count", "byte_count", "Label_multi").dropDuplicates()
    readings = readings.withColumn("ts_us", F.round(F.col("timestamp") * 1_000_000).cast("long"))
    scanned = ordered_scan(readings, key, order=["ts_us", "packet_count", "byte_count", "Label_multi"], lags={
        "prev_ts": F.col("ts_us"), "prev_packets": F.col("packet_count"), "prev_bytes": F.col("byte_count")})
    reset = F.col("packet_count") < F.col("prev_packets")
    dp = F.when(~F.col("has_prev"), F.lit(None)).when(reset, F.col("packet_count")) \
          .otherwise(F.col("packet_count") - F.col("prev_packets"))
    db = F.when(~F.col("has_prev"), F.lit(None)).when(reset, F.col("byte_count")) \
          .otherwise(F.col("byte_count") - F.col("prev_bytes"))
    dt = (F.col("ts_us") - F.col("prev_ts")) / F.lit(1e6)
    out = scanned.select(*key, "timestamp", "packet_count", "byte_count", dp.alias("packets_added"),
                         db.alias("bytes_added"), F.when(F.col("has_prev"), dt).alias("interval_s"), "Label_multi")
    return out.withColumns({
        "pkt_rate_interval": F.when(F.col("interval_s") > 0, F.col("packets_added") / F.col("interval_s")),
        "byte_rate_interval": F.when(F.col("interval_s") > 0, F.col("bytes_added") / F.col("interval_s")),
    })


def flow_burst_report(deltas: DataFrame, key: list[str] = RULE_KEY) -> DataFrame:
    """Per run and phase: the highest per-interval packet rate of any rule, the rule holding it
    (ties by the rule's key), the reading's time and the phase's readings with a rate.

    Lifetime averages flatten a flood into the whole rule lifetime; the
    interval rates show when and where the burst happened.
    """
    rated = deltas.filter(F.col("pkt_rate_interval").isNotNull())
    rule = F.struct(*[F.col(c) for c in key if c != "run_id"])
    best = F.max(F.struct(F.col("pkt_rate_interval"), F.col("timestamp"), rule.alias("rule")))
    g = rated.groupBy("run_id", F.col("Label_multi").alias("phase")).agg(
        best.alias("_b"), F.count("*").alias("rated_readings"))
    return g.select("run_id", "phase", F.col("_b.pkt_rate_interval").alias("max_pkt_rate"),
                    F.col("_b.timestamp").alias("at_timestamp"),
                    *[F.col(f"_b.rule.{c}").alias(c) for c in key if c != "run_id"], "rated_readings")
