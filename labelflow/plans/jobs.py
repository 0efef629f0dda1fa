"""The library's named jobs over a folder of lab tables.

Each function takes ``(spark, base_dir)`` where ``base_dir`` holds the lab's
Parquet tables (``capture_frames.parquet``, ``run_phases.parquet``, ...) and
returns a DataFrame.  Nothing is collected; the caller decides how to act.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelflow.operators import alignment, flow_audit, flow_stats, labels, packets, quality, subnets, windows
from labelflow.operators.ordering import with_row_numbers
from labelflow.functions.timestamps import parse_epoch_us
from labelflow.schemas import IMPORTED_TABLES, SOURCE_NAMES
from labelflow.session import ensure_utc
from labelflow.sources.tables import load_table


def _imported(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: load_table(spark, base_dir, name) for name in IMPORTED_TABLES}


def _times(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    return [alignment.source_times(load_table(spark, base_dir, name), SOURCE_NAMES[name],
                                   text_time=(name == "biflow_records"))
            for name in IMPORTED_TABLES]


# ---- labelling -------------------------------------------------------------

def build_timeline(spark, base_dir):
    """Phase starts of every run turned into intervals; each phase ends where the next begins."""
    return labels.build_timeline(load_table(spark, base_dir, "run_phases"))


def label_by_timeline(spark, base_dir):
    """Imported packet rows relabelled from their run's phases (last matching phase wins, 'unknown' otherwise)."""
    return packets.relabel_packets(load_table(spark, base_dir, "packet_records"),
                                   load_table(spark, base_dir, "run_phases"))


def packet_features(spark, base_dir):
    """Every captured frame decoded into the 30 link, IPv4 and transport header fields."""
    return packets.packet_features(load_table(spark, base_dir, "capture_frames"))


def build_packet_dataset(spark, base_dir):
    """The labelled packet table: frames decoded, each file's clock aligned to its run, labelled by phase, four classes kept."""
    return packets.build_packet_dataset(load_table(spark, base_dir, "capture_frames"),
                                        load_table(spark, base_dir, "run_phases"))


def labelling_yield(spark, base_dir):
    """Per class capture file: frames processed, kept and discarded by the labelling, and whether the fallback window was used."""
    align = packets.file_alignment(load_table(spark, base_dir, "capture_frames"),
                                   load_table(spark, base_dir, "run_phases"))
    return packets.labelling_yield(align)


def build_packet_dataset_basic(spark, base_dir):
    """The basic packet layout labelled by the run timeline without clock alignment; every label kept."""
    return packets.build_packet_dataset_basic(load_table(spark, base_dir, "capture_frames"),
                                              load_table(spark, base_dir, "run_phases"))


def filter_network(spark, base_dir, cidr: str = "192.168.0.0/16"):
    """Packet rows with either IPv4 address inside a CIDR block (192.168.0.0/16 by default)."""
    return packets.filter_network(load_table(spark, base_dir, "packet_records"), cidr)


def header_anomalies(spark, base_dir):
    """Protocol-compliance issues and a score for every TCP or UDP packet row."""
    return packets.header_anomalies(with_row_numbers(load_table(spark, base_dir, "packet_records")))


def classify_subnets(spark, base_dir):
    """Path class (same subnet, inter-subnet, gateway, unknown) of every address pair against the subnet table."""
    return subnets.classify_subnets(load_table(spark, base_dir, "packet_records"),
                                    load_table(spark, base_dir, "subnets"))


def tcp_issues(spark, base_dir):
    """RST packets and retransmitted segments per capture file."""
    return packets.tcp_issues(load_table(spark, base_dir, "capture_frames"))


# ---- counter polls ---------------------------------------------------------

def build_flow_stats_dataset(spark, base_dir):
    """Counter polls exploded, parsed and labelled into the flow statistics table."""
    return flow_stats.build_flow_stats_dataset(load_table(spark, base_dir, "flow_polls"),
                                               load_table(spark, base_dir, "run_phases"))


def poll_health(spark, base_dir):
    """Per run: answered and non-empty polls, rule rows and distinct rules."""
    return flow_stats.poll_health(load_table(spark, base_dir, "flow_polls"))


def empty_poll_streaks(spark, base_dir):
    """Every 30th consecutive empty poll of a run, with the phase it fell in."""
    return flow_stats.empty_poll_streaks(load_table(spark, base_dir, "flow_polls"),
                                         load_table(spark, base_dir, "run_phases"))


# ---- table quality ---------------------------------------------------------

def class_distribution(spark, base_dir):
    """Rows and share per class, per binary class and in total, for each imported table."""
    return quality.class_distribution(_imported(spark, base_dir))


def quality_profile(spark, base_dir):
    """Per table and column: type, missing and infinite cells, with the table's size."""
    return quality.quality_profile(_imported(spark, base_dir))


def cardinality_profile(spark, base_dir):
    """Exact distinct values per column and a cardinality class, to spot identifiers and constants."""
    return quality.cardinality_profile(_imported(spark, base_dir))


def cardinality_profile_approx(spark, base_dir):
    """Cardinality profile from HyperLogLog sketches, for very wide or very large tables."""
    return quality.cardinality_profile_approx(_imported(spark, base_dir))


def duplicate_report(spark, base_dir):
    """Original, repeated and remaining rows per imported table, with totals."""
    return quality.duplicate_report(_imported(spark, base_dir))


def unknown_label_report(spark, base_dir):
    """Per imported table: rows, distinct labels and rows labelled 'unknown'."""
    return quality.unknown_label_report(_imported(spark, base_dir))


def common_labels(spark, base_dir):
    """Labels held by all imported tables and their share of the packet table's labels."""
    return quality.common_labels(_imported(spark, base_dir))


def schema_drift(spark, base_dir):
    """Columns each imported table lacks or adds against the packet table."""
    return quality.schema_drift(_imported(spark, base_dir))


def normalize_timestamps(spark, base_dir):
    """Mixed-format two-way flow times parsed to epoch microseconds; rows that fail are skipped."""
    ensure_utc(spark)
    rows = with_row_numbers(load_table(spark, base_dir, "biflow_records").select("timestamp"))
    out = rows.select("row_no", "timestamp", parse_epoch_us(F.col("timestamp")).alias("ts_us"))
    return out.filter(F.col("ts_us").isNotNull())


# ---- timeline coverage -----------------------------------------------------

def label_spans(spark, base_dir):
    """First time, last time, duration and rows of each label in each imported table."""
    return alignment.label_spans(_times(spark, base_dir))


def align_two_way(spark, base_dir):
    """How well the packet and flow statistics spans of each label line up."""
    return alignment.align_two_way(alignment.label_spans(_times(spark, base_dir)[:2]))


def alignment_score(spark, base_dir):
    """Overall two-way alignment score and grade, with missing and poorly aligned labels."""
    return alignment.alignment_score(alignment.label_spans(_times(spark, base_dir)[:2]))


def alignment_score_by_run(spark, base_dir):
    """The two-way alignment score and grade of every run on its own."""
    runs = load_table(spark, base_dir, "packet_records").select("run_id").union(
        load_table(spark, base_dir, "flow_stat_rows").select("run_id"))
    return alignment.alignment_score(alignment.label_spans(_times(spark, base_dir)[:2], by_run=True), by_run=True,
                                     runs=runs)


def align_three_way(spark, base_dir):
    """How the packet, flow statistics and two-way flow spans of each label line up together."""
    return alignment.align_three_way(alignment.label_spans(_times(spark, base_dir)))


def coverage_summary(spark, base_dir):
    """Summary of the three-way alignment: statuses, grade, coverage per source, large gaps."""
    return alignment.coverage_summary(align_three_way(spark, base_dir))


def collection_shortfall(spark, base_dir):
    """Sources whose total time span is more than 10 s shorter than the longest one's."""
    return alignment.collection_shortfall(alignment.label_spans(_times(spark, base_dir)))


# ---- two-way flow audits ---------------------------------------------------

def _biflows(spark, base_dir):
    return load_table(spark, base_dir, "biflow_records")


def protocol_validity(spark, base_dir):
    """Flows, share, name and validity of every protocol value in the two-way flow table."""
    return flow_audit.protocol_validity(_biflows(spark, base_dir))


def protocol_by_class(spark, base_dir):
    """Class by protocol flow counts, zero-filled."""
    return flow_audit.protocol_by_class(_biflows(spark, base_dir))


def flow_characteristics(spark, base_dir):
    """Per class: flows, attack port shares, ephemeral sources, duration and packet statistics."""
    return flow_audit.flow_characteristics(_biflows(spark, base_dir))


def tcp_flag_profile(spark, base_dir):
    """Mean and maximum TCP flag counts per flow for the SYN attack classes."""
    return flow_audit.tcp_flag_profile(_biflows(spark, base_dir))


def rate_and_port_checks(spark, base_dir):
    """Whether flood classes have low packet rates and SYN / UDP floods use ephemeral ports."""
    return flow_audit.rate_and_port_checks(_biflows(spark, base_dir))


def label_consistency(spark, base_dir):
    """Class by binary label cross-table, flagging contradicting pairs."""
    return flow_audit.label_consistency(_biflows(spark, base_dir))


def dataset_health(spark, base_dir):
    """Class-group and valid-protocol shares and the health issues of the two-way flow table."""
    return flow_audit.dataset_health(_biflows(spark, base_dir))


def duration_box_stats(spark, base_dir):
    """Quartiles, whiskers and outliers of flow duration per class."""
    return flow_audit.duration_box_stats(_biflows(spark, base_dir))


def feature_correlation(spark, base_dir):
    """Pearson correlation of the named two-way flow features, every ordered pair."""
    return flow_audit.feature_correlation(_biflows(spark, base_dir))


def top_ports(spark, base_dir):
    """The ten most frequent destination ports of SYN attack flows."""
    return flow_audit.top_ports(_biflows(spark, base_dir))


def biflow_audit_report(spark, base_dir):
    """All two-way flow audits of the table, saved as one JSON report folder per dataset."""
    from labelflow.session import materialize, scratch_path
    report = materialize(flow_audit.biflow_audit_report({"biflow_records": _biflows(spark, base_dir)}))
    report.write.partitionBy("dataset").json(scratch_path(spark, "biflow-audit-report"))
    return report


# ---- two-way flows from captures -------------------------------------------

def _flow_parts(spark, base_dir, bulk_gap_us: int | None = None):
    from labelflow.operators import biflows
    frames = load_table(spark, base_dir, "capture_frames")
    fp = biflows.flow_packets(frames, bulk_gap_us=bulk_gap_us or biflows.BULK_GAP_US)
    return biflows, fp


def assemble_flows(spark, base_dir):
    """Two-way flows assembled from each capture file, with their 5-tuple, start and packets."""
    biflows, fp = _flow_parts(spark, base_dir)
    return biflows.flow_core(fp).select(*biflows.FLOW_KEY_OUT, "packets")


def _core_features(spark, base_dir, cols):
    biflows, fp = _flow_parts(spark, base_dir)
    return biflows.flow_core(fp).select(*biflows.FLOW_KEY_OUT, *cols)


def flow_volume_features(spark, base_dir):
    """Duration, per-direction totals, rates and down/up ratio of every assembled flow."""
    return _core_features(spark, base_dir, [
        "flow_duration", "tot_fwd_pkts", "tot_bwd_pkts", "totlen_fwd_pkts", "totlen_bwd_pkts", "flow_byts_s",
        "flow_pkts_s", "fwd_pkts_s", "bwd_pkts_s", "down_up_ratio"])


def flow_size_features(spark, base_dir):
    """Packet-length, header and segment-size statistics per direction of every flow."""
    return _core_features(spark, base_dir, [
        "fwd_pkt_len_max", "fwd_pkt_len_min", "fwd_pkt_len_mean", "fwd_pkt_len_std",
        "bwd_pkt_len_max", "bwd_pkt_len_min", "bwd_pkt_len_mean", "bwd_pkt_len_std",
        "pkt_len_max", "pkt_len_min", "pkt_len_mean", "pkt_len_std", "pkt_len_var", "pkt_size_avg",
        "fwd_header_len", "bwd_header_len", "fwd_seg_size_avg", "bwd_seg_size_avg", "fwd_seg_size_min",
        "fwd_act_data_pkts"])


def flow_iat_features(spark, base_dir):
    """Inter-arrival statistics of every flow, overall and per direction."""
    return _core_features(spark, base_dir, [
        "flow_iat_mean", "flow_iat_max", "flow_iat_min", "flow_iat_std",
        "fwd_iat_tot", "fwd_iat_max", "fwd_iat_min", "fwd_iat_mean", "fwd_iat_std",
        "bwd_iat_tot", "bwd_iat_max", "bwd_iat_min", "bwd_iat_mean", "bwd_iat_std"])


def flow_flag_features(spark, base_dir):
    """TCP flag counts and first window sizes of every flow."""
    return _core_features(spark, base_dir, [
        "fwd_psh_flags", "bwd_psh_flags", "fwd_urg_flags", "bwd_urg_flags", "fin_flag_cnt", "syn_flag_cnt",
        "rst_flag_cnt", "psh_flag_cnt", "ack_flag_cnt", "urg_flag_cnt", "ece_flag_cnt", "cwr_flag_count",
        "init_fwd_win_byts", "init_bwd_win_byts"])


def flow_subflow_features(spark, base_dir):
    """Packets and bytes per subflow (split at gaps over 1 s) in each direction."""
    return _core_features(spark, base_dir, [
        "subflow_fwd_pkts", "subflow_bwd_pkts", "subflow_fwd_byts", "subflow_bwd_byts"])


def flow_activity_features(spark, base_dir):
    """Active and idle period statistics of every flow (gaps over 5 s are idle)."""
    biflows, fp = _flow_parts(spark, base_dir)
    keys = biflows.flow_core(fp).select(*biflows.FLOW, *biflows.FLOW_KEY_OUT)
    act = biflows.flow_activity(fp)
    return keys.join(act, on=biflows.FLOW, how="inner").select(
        *biflows.FLOW_KEY_OUT, "active_max", "active_min", "active_mean", "active_std",
        "idle_max", "idle_min", "idle_mean", "idle_std")


def flow_bulk_features(spark, base_dir, gap_s: float = 1.0):
    """Bulk transfer statistics per direction of every flow."""
    biflows, fp = _flow_parts(spark, base_dir, bulk_gap_us=int(gap_s * 1_000_000))
    keys = biflows.flow_core(fp).select(*biflows.FLOW, *biflows.FLOW_KEY_OUT)
    bulk = biflows.flow_bulk(fp)
    out = keys.join(bulk, on=biflows.FLOW, how="left").fillna(0.0, subset=biflows.BULK_COLUMNS)
    return out.select(*biflows.FLOW_KEY_OUT, *biflows.BULK_COLUMNS)


def build_biflow_dataset(spark, base_dir):
    """The two-way flow table: all 82 features in order, labelled by capture file name."""
    from labelflow.operators import biflows
    return biflows.build_biflow_dataset(load_table(spark, base_dir, "capture_frames"))


# ---- capture files ---------------------------------------------------------

def inter_arrival_stats(spark, base_dir):
    """Per capture file: mean, exact median and deviation of gaps between consecutive frames."""
    from labelflow.operators import captures
    return captures.inter_arrival_stats(load_table(spark, base_dir, "capture_frames"))


def inter_arrival_stats_approx(spark, base_dir):
    """Inter-arrival statistics with an approximate median, for very large captures."""
    from labelflow.operators import captures
    return captures.inter_arrival_stats(load_table(spark, base_dir, "capture_frames"), approx_accuracy=10_000)


def capture_inventory(spark, base_dir):
    """Listed capture files and absent class files: size, frames, validity and reason."""
    from labelflow.operators import captures
    return captures.capture_inventory(load_table(spark, base_dir, "capture_listing"),
                                      load_table(spark, base_dir, "capture_frames"))


def merge_captures(spark, base_dir):
    """Each class's frames from all runs in one time order, numbered per combined capture."""
    from labelflow.operators import captures
    return captures.merge_captures(load_table(spark, base_dir, "capture_frames").drop("wire_length"))


# ---- leakage audit ---------------------------------------------------------

def leakage_screen(spark, base_dir):
    """Leakage risk patterns matched by every column name, with the column's cardinality class."""
    from labelflow.operators import leakage
    return leakage.leakage_screen(quality.cardinality_profile(_imported(spark, base_dir)))


def _packets_with_row_no(spark, base_dir):
    return with_row_numbers(load_table(spark, base_dir, "packet_records"))


def encode_features(spark, base_dir):
    """The packet table made numeric for probing: identifiers dropped, strings ranked, nulls zeroed."""
    from labelflow.operators import leakage
    enc = leakage.encode_for_probe(_packets_with_row_no(spark, base_dir))
    return enc.select("row_no", *[c for c in enc.columns if c != "row_no"])


def feature_stats_by_class(spark, base_dir):
    """Per numeric packet feature and class: statistics and the perfect-separation flag."""
    from labelflow.operators import leakage
    return leakage.feature_stats_by_class(load_table(spark, base_dir, "packet_records"))


def stratified_split(spark, base_dir, seed: int = 42):
    """Repeatable, exact 70/30 train/test split of the packet table by class."""
    from labelflow.operators import leakage
    split = leakage.stratified_split(_packets_with_row_no(spark, base_dir), "Label_binary", seed=seed)
    return split.select("row_no", F.col("Label_binary").cast("int").alias("label"), "split")


class Probe:
    """A fitted probe tree with its test predictions, importances and rules."""

    def __init__(self, spark, table: DataFrame, target: str, seed: int = 42, encoded: bool = False):
        from labelflow.operators import leakage
        from labelflow.session import materialize
        rows = table if "row_no" in table.columns else with_row_numbers(table)
        enc = rows if encoded else leakage.encode_for_probe(rows)
        if target == "Label_multi":
            enc = leakage.rank_encode(enc.filter(F.col(target).isNotNull()), target)
        enc = enc.drop(*[c for c in leakage.LABELS if c != target])
        split = materialize(leakage.stratified_split(enc, target, seed=seed))
        self.features = [c for c in enc.columns if c not in ("row_no", target)]
        self.model, self.assembler = leakage.probe_tree(split.filter(F.col("split") == "train"), self.features, target,
                                                        seed=seed)
        self.predictions = leakage.predict(self.model, self.assembler, split.filter(F.col("split") == "test"), target)
        self.importances = leakage.importances(self.model, self.features, spark)
        self.rules = leakage.tree_rules(self.model, self.features, 3)


class StoredProbe:
    """A probe fitted once and kept in the shared folder: predictions, importances and rules."""

    def __init__(self, spark, root: str):
        self.root = root
        self.predictions = spark.read.parquet(f"{root}/predictions")
        self.importances = spark.read.parquet(f"{root}/importances")

    @property
    def rules(self) -> str:
        spark = self.predictions.sparkSession
        return spark.read.text(f"{self.root}/rules", wholetext=True).first()[0]


def _packet_probe(spark, base_dir, target: str = "Label_binary", seed: int = 42):
    """The packet table's probe, fitted once per table version and reused by every report on it.

    The key covers the table's file listing, the target, the seed and the
    tree settings, so a changed table is probed again.  A new probe is
    written to an attempt folder and renamed into place.
    """
    import uuid
    from labelflow.operators import leakage
    from labelflow.session import shared_dir
    from labelflow.sources import files
    from labelflow.sources.tables import table_path
    stamp = files.fingerprint(spark, table_path(base_dir, "packet_records"))
    key = f"{stamp}-{target}-{seed}-d{leakage.TREE_DEPTH}-m{leakage.TREE_MIN_LEAF}-t{leakage.TEST_SHARE}"
    root = f"{shared_dir(spark)}/probes/{key}"
    if not files.exists(spark, root):
        probe = Probe(spark, _packets_with_row_no(spark, base_dir), target, seed=seed)
        attempt = f"{shared_dir(spark)}/probes/_attempts/{key}-{uuid.uuid4().hex[:8]}"
        probe.predictions.write.parquet(f"{attempt}/predictions")
        probe.importances.write.parquet(f"{attempt}/importances")
        spark.createDataFrame([(probe.rules,)], "value string").coalesce(1).write.text(f"{attempt}/rules")
        if not files.exists(spark, root):
            files.rename(spark, attempt, root)
    return StoredProbe(spark, root)


def tree_probe(spark, base_dir):
    """Test-row predictions of the probe tree; its rules (to depth 3) and importances are stored beside them."""
    return _packet_probe(spark, base_dir).predictions


def confusion_matrix(spark, base_dir):
    """Actual by predicted counts of the probe tree's test predictions."""
    from labelflow.operators import leakage
    return leakage.confusion_matrix(_packet_probe(spark, base_dir).predictions)


def classification_report(spark, base_dir):
    """Accuracy and per-class precision, recall and F1 of the probe tree."""
    from labelflow.operators import leakage
    return leakage.classification_report(leakage.confusion_matrix(_packet_probe(spark, base_dir).predictions))


def rank_feature_risk(spark, base_dir):
    """The probe tree's features ranked by importance, with a leakage risk grade."""
    from labelflow.operators import leakage
    return leakage.rank_feature_risk(_packet_probe(spark, base_dir).importances)


def prune_leaky_features(spark, base_dir):
    """Per feature: whether to drop it and why, from importance and known protocol fields."""
    from labelflow.operators import leakage
    return leakage.prune_decisions(_packet_probe(spark, base_dir).importances)


def leakage_validation(spark, base_dir, targets=("Label_binary", "Label_multi")):
    """Per imported table and target: probe accuracy, importance concentration, indicators and risk."""
    from labelflow.operators import leakage
    from labelflow.session import compiled_wide_rows, materialize
    rows = []
    for name, table in _imported(spark, base_dir).items():
        with compiled_wide_rows(spark):
            encoded = materialize(leakage.encode_for_probe(with_row_numbers(table)))
        for target in targets:
            with compiled_wide_rows(spark):
                probe = Probe(spark, encoded, target, encoded=True)
                confusion = materialize(leakage.confusion_matrix(probe.predictions))
            report = leakage.classification_report(confusion)
            acc = report.filter(F.col("class") == "accuracy").select(F.col("precision").alias("accuracy"))
            imp = probe.importances
            w = Window.orderBy(F.desc("importance"), F.asc("feature"))
            top = imp.withColumn("_r", F.row_number().over(w)).agg(
                F.max(F.when(F.col("_r") == 1, F.col("importance"))).alias("top1"),
                F.sum(F.when(F.col("_r") <= 3, F.col("importance"))).alias("top3"),
                F.avg((F.col("importance") == 0).cast("double")).alias("zero_share"),
                F.max_by("feature", F.struct(F.col("importance"), F.lit(0) - F.col("_r"))).alias("top_feature"))
            one = acc.withColumn("_k", F.lit(1)).join(top.withColumn("_k", F.lit(1)), "_k").drop("_k") \
                     .select(F.lit(name).alias("dataset"), F.lit(target).alias("target"), "*")
            rows.append(one)
    from functools import reduce
    out = reduce(lambda a, b: a.unionByName(b), rows)
    g = leakage.leakage_grade(F.col("accuracy"), F.col("top1"), F.col("top3"), F.col("zero_share"))
    out = out.withColumns(g)
    best = F.max("accuracy").over(Window.partitionBy("dataset"))
    return out.withColumn("dataset_risk", F.when(best > 0.95, "HIGH").when(best > 0.90, "MEDIUM").otherwise("LOW"))


# ---- combine, clean and export ---------------------------------------------

def _combine(spark, base_dir, name):
    from labelflow.operators import clean
    from labelflow.session import scratch_path
    table = load_table(spark, base_dir, name)
    out = scratch_path(spark, f"combined-{name}")
    clean.run_row_counts(table).write.parquet(f"{out}/{name}_run_counts.parquet")
    return clean.write_combined(clean.combine_runs(table), out, name)


def combine_packet_runs(spark, base_dir):
    """All runs' packet rows in one table without unknown or cooldown rows, each row once."""
    return _combine(spark, base_dir, "packet_records")


def combine_flow_stat_runs(spark, base_dir):
    """All runs' flow statistics in one table without unknown or cooldown rows, each row once."""
    return _combine(spark, base_dir, "flow_stat_rows")


def export_chunked(spark, base_dir, max_mb: float = 95.0):
    """Every imported table written as headed CSV chunks under a size limit, with a manifest."""
    from functools import reduce
    from labelflow.operators import clean
    from labelflow.session import scratch_path
    from concurrent.futures import ThreadPoolExecutor
    out = scratch_path(spark, "export")
    tables = list(_imported(spark, base_dir).items())
    # The tables are independent, so their jobs are submitted together and share the cluster.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        parts = list(pool.map(lambda item: clean.export_chunked(item[1], item[0], out, max_mb), tables))
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---- streams -----------------------------------------------------------------

def _stream(spark, base_dir, name):
    from labelflow.sources.tables import table_path
    from labelflow.streaming.changelog import stream_files
    return stream_files(spark, table_path(base_dir, name), load_table(spark, base_dir, name).schema)


def latest_flow_table(spark, base_dir, switch_id: str | None = None):
    """Current rules of every switch from the poll stream (each snapshot replaces the previous)."""
    from labelflow.streaming import changelog, controller
    out, ck = changelog.workspace(spark, "latest-flow-table")
    return controller.latest_flow_table_stream(_stream(spark, base_dir, "flow_polls"), out, ck, switch_id)


def host_bindings(spark, base_dir):
    """Latest MAC and attachment point of every source address, from the sighting stream."""
    from labelflow.streaming import changelog, controller
    out, ck = changelog.workspace(spark, "host-bindings")
    return controller.host_bindings_stream(_stream(spark, base_dir, "host_sightings"), out, ck)


def port_bindings(spark, base_dir):
    """Latest port, first sighting and port moves of every MAC address per switch."""
    from labelflow.streaming import changelog, controller
    out, ck = changelog.workspace(spark, "port-bindings")
    return controller.port_bindings_stream(_stream(spark, base_dir, "host_sightings"), out, ck)


def host_bindings_windowed(spark, base_dir):
    """Per-minute sightings per address from the stream, dropping rows far behind their run."""
    from labelflow.streaming import changelog, controller
    out, ck = changelog.workspace(spark, "host-windows")
    return controller.host_windows_stream(_stream(spark, base_dir, "host_sightings"), out, ck)


def traffic_counters(spark, base_dir):
    """Running packets, bytes, switches and learned addresses per run, from the stream."""
    from labelflow.streaming import changelog, controller
    out, ck = changelog.workspace(spark, "traffic-counters")
    return controller.traffic_counters_stream(_stream(spark, base_dir, "host_sightings"), out, ck)


def traffic_counters_approx(spark, base_dir):
    """Traffic counters with sketch-based distinct address counts, for spoofed floods."""
    from labelflow.streaming import changelog, controller
    out, ck = changelog.workspace(spark, "traffic-counters-approx")
    return controller.traffic_counters_stream(_stream(spark, base_dir, "host_sightings"), out, ck, approx=True)


# ---- publishing ----------------------------------------------------------------

def publish_packet_dataset(spark, base_dir, out_dir):
    """Write the labelled packet table one folder per run, with the per-file yield (and fallback flag)."""
    alignment = packets.file_alignment(load_table(spark, base_dir, "capture_frames"),
                                       load_table(spark, base_dir, "run_phases"))
    from labelflow.session import materialize
    alignment = materialize(alignment)
    table = packets.build_packet_dataset(load_table(spark, base_dir, "capture_frames"),
                                         load_table(spark, base_dir, "run_phases"), alignment=alignment)
    table.write.partitionBy("run_id").parquet(f"{out_dir}/packets")
    packets.labelling_yield(alignment).write.parquet(f"{out_dir}/labelling_yield")
    return spark.read.parquet(f"{out_dir}/labelling_yield")


def publish_flow_stats_dataset(spark, base_dir, out_dir):
    """Write the labelled flow statistics one folder per run, with the poll health and empty streaks."""
    polls = load_table(spark, base_dir, "flow_polls")
    phases = load_table(spark, base_dir, "run_phases")
    flow_stats.build_flow_stats_dataset(polls, phases).write.partitionBy("run_id").parquet(f"{out_dir}/flow_stats")
    flow_stats.poll_health(polls).write.parquet(f"{out_dir}/poll_health")
    flow_stats.empty_poll_streaks(polls, phases).write.parquet(f"{out_dir}/empty_poll_streaks")
    return spark.read.parquet(f"{out_dir}/poll_health")


# ---- further audits ------------------------------------------------------------

def label_shift_by_run(spark, base_dir):
    """Per run and class, the class share within the run against its share in the whole table."""
    return quality.label_shift_by_run(_imported(spark, base_dir))


def flow_stats_deltas(spark, base_dir):
    """Counters added between consecutive readings of each rule, with per-interval rates."""
    return flow_stats.flow_stats_deltas(load_table(spark, base_dir, "flow_stat_rows"))


def flow_burst_report(spark, base_dir):
    """Per run and phase: the highest per-interval packet rate of any rule and the rule holding it."""
    return flow_stats.flow_burst_report(flow_stats.flow_stats_deltas(load_table(spark, base_dir, "flow_stat_rows")))


def capture_clock_offsets(spark, base_dir):
    """Per class capture file: first frame time, class phase start, the clock offset applied and the fallback flag."""
    align = packets.file_alignment(load_table(spark, base_dir, "capture_frames"),
                                   load_table(spark, base_dir, "run_phases"))
    return align.select("run_id", "source_file", F.col("first_ts").alias("first_frame_us"),
                        (F.col("first_ts") + F.col("offset_us")).alias("class_start_us"), "offset_us",
                        (F.col("offset_us") / F.lit(1e6)).alias("offset_s"), "processed", "kept", "fallback")


def run_scorecard(spark, base_dir):
    """One row per run: capture yield, poll health, two-way alignment grade and largest class shift.

    Each part is a per-run aggregate of its own job; the parts meet in
    equi-joins on run_id (a few rows per run), so the scorecard costs little
    more than its parts.
    """
    tables = {n: load_table(spark, base_dir, n) for n in
              ["capture_frames", "flow_polls", "packet_records", "flow_stat_rows", "biflow_records"]}
    runs = reduce(lambda a, b: a.union(b), [t.select("run_id") for t in tables.values()]) \
        .filter(F.col("run_id").isNotNull()).distinct()
    align = packets.file_alignment(tables["capture_frames"], load_table(spark, base_dir, "run_phases"))
    yields = align.groupBy("run_id").agg(
        F.sum("processed").alias("frames"), F.sum("kept").alias("kept_frames"),
        F.count_if("fallback").alias("fallback_files"))
    polls = flow_stats.poll_health(tables["flow_polls"]).select("run_id", "polls", "non_empty_pct")
    scores = alignment_score_by_run(spark, base_dir).select(
        "run_id", F.col("score_pct").alias("alignment_score_pct"), F.col("grade").alias("alignment_grade"))
    shift = quality.label_shift_by_run({n: tables[n] for n in IMPORTED_TABLES}).groupBy("run_id").agg(
        F.max(F.abs("shift_pct")).alias("max_class_shift_pct"))
    out = runs.join(yields, "run_id", "left").join(polls, "run_id", "left") \
              .join(scores, "run_id", "left").join(shift, "run_id", "left")
    kept_pct = F.when(F.col("frames") > 0, F.col("kept_frames") / F.col("frames") * 100.0)
    return out.select("run_id", F.coalesce("frames", F.lit(0)).cast("long").alias("frames"),
                      F.coalesce("kept_frames", F.lit(0)).cast("long").alias("kept_frames"), kept_pct.alias("kept_pct"),
                      F.coalesce("fallback_files", F.lit(0)).cast("long").alias("fallback_files"),
                      F.coalesce("polls", F.lit(0)).cast("long").alias("polls"), "non_empty_pct",
                      "alignment_score_pct", "alignment_grade", "max_class_shift_pct")


def biflow_parity(spark, base_dir):
    """Per class: flows built from the captures against the imported two-way flow rows.

    Both sides go through the same class characteristics (counts, means and
    exact medians); a full outer join on the class keeps classes seen on
    one side only.
    """
    from labelflow.operators import biflows
    built = flow_audit.flow_characteristics(biflows.build_biflow_dataset(load_table(spark, base_dir, "capture_frames")))
    imported = flow_audit.flow_characteristics(_biflows(spark, base_dir))
    keep = ["flows", "median_duration", "median_fwd_pkts", "median_bwd_pkts"]
    b = built.select("label", *[F.col(c).alias(f"built_{c}") for c in keep])
    i = imported.select("label", *[F.col(c).alias(f"imported_{c}") for c in keep])
    out = b.join(i, "label", "full")
    return out.select("label", *[F.coalesce(F.col(f"{side}_flows"), F.lit(0)).alias(f"{side}_flows")
                                 for side in ("built", "imported")],
                      *[F.col(f"{side}_{c}") for c in keep[1:] for side in ("built", "imported")],
                      (F.col("built_median_duration") - F.col("imported_median_duration")).alias("median_duration_diff"))


def phase_boundary_leak(spark, base_dir, window_s: float = 2.0):
    """Imported packets within a few seconds of each phase change, and how many stored labels disagree there."""
    t_us = F.round(F.col("timestamp") * 1_000_000).cast("long")
    return labels.boundary_disagreement(load_table(spark, base_dir, "packet_records"),
                                        load_table(spark, base_dir, "run_phases"), t_us, int(window_s * 1_000_000))


def build_window_dataset(spark, base_dir):
    """Per run and second: traffic volume, protocol mix, address entropy and label, to train flood detectors."""
    return windows.build_window_dataset(load_table(spark, base_dir, "packet_records"))


def capture_gap_report(spark, base_dir, threshold_s: float = 1.0):
    """Per capture file: stretches of its phase without frames, to find outages of the capture."""
    from labelflow.operators import captures
    return captures.capture_gap_report(load_table(spark, base_dir, "capture_frames"),
                                       load_table(spark, base_dir, "run_phases"), threshold_s)


def complete_timelines(spark, base_dir):
    """Every run's phases, recovered from its capture files where none were stored."""
    return labels.complete_timelines(load_table(spark, base_dir, "run_phases"), load_table(spark, base_dir, "capture_frames"))


def trace_forged_sources(spark, base_dir):
    """Switch ports and hosts that send under forged source addresses, and in which phases."""
    return subnets.trace_forged_sources(load_table(spark, base_dir, "host_sightings"), load_table(spark, base_dir, "subnets"),
                                        load_table(spark, base_dir, "run_phases"))


def train_flow_detector(spark, base_dir):
    """Train and store an attack detector on two-way flows; its scores on source addresses it has never seen."""
    from labelflow.operators import detector
    from labelflow.session import scratch_path
    return detector.train_flow_detector(_biflows(spark, base_dir), scratch_path(spark, "flow-detector"))


# ---- recordings and published datasets ------------------------------------------

def process_recorded_runs(spark, base_dir, root: str | None = None, runs: list[str] | None = None):
    """Build and store the three datasets of every recorded run; the classes of each run and dataset."""
    from labelflow.plans import recorded
    from labelflow.session import scratch_path
    tables = [load_table(spark, base_dir, name) for name in ("capture_frames", "flow_polls", "run_phases")]
    return recorded.process_recorded_runs(*tables, root or scratch_path(spark, "recorded"), runs)


def publish_datasets(spark, base_dir, root: str | None = None):
    """Combine, clean and export the three imported tables; what was read, dropped and published."""
    from labelflow.plans import published
    from labelflow.session import scratch_path
    return published.publish_datasets(_imported(spark, base_dir), root or scratch_path(spark, "published"),
                                      scratch_path(spark, "export"))


def write_combined_captures(spark, base_dir, out_dir: str | None = None):
    """Write one time-ordered capture file per class; its sources, frames and size."""
    from labelflow.operators import captures
    from labelflow.session import scratch_path
    return captures.write_combined_captures(load_table(spark, base_dir, "capture_frames"),
                                            out_dir or scratch_path(spark, "combined-captures"))


def alert_floods(spark, base_dir):
    """Hosts under a flood, from the stream of imported packets, and how far the stored labels agree."""
    from labelflow.streaming import alerts, changelog
    out, ck = changelog.workspace(spark, "flood-alerts")
    return alerts.alert_floods_stream(_stream(spark, base_dir, "packet_records"), out, ck)
