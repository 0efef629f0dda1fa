"""Label-leakage audit: name screening, encoding, stratified split, probe tree and grading.

A table leaks its label when a few features (or an identifier) predict it
almost perfectly.  The audit fits a depth-limited MLlib decision tree on a
repeatable stratified split and grades accuracy and importance
concentration.  Everything is distributed: string ranks come from a global
sort of each column's distinct values, the split ranks only the rows around
its cut, and the tree is MLlib's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelflow.operators.joins import maybe_broadcast
from labelflow.operators.ordering import with_row_numbers
from labelflow.schemas import IDENTIFIER_COLUMNS
from labelflow.session import materialize

LABELS = ["Label_multi", "Label_binary"]
NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)

# Column-name patterns of the leakage screen, per list, with the list's risk.
SCREEN_LISTS = [
    ("target", "CRITICAL", ["label", "class", "attack", "malicious", "benign", "normal"]),
    ("statistical", "HIGH", ["avg_", "mean_", "std_", "var_", "min_", "max_", "sum_", "count_", "rate"]),
    ("protocol", "MEDIUM", ["tcp_flags", "icmp_type", "tcp_seq", "tcp_ack", "urgent", "rst", "syn", "fin"]),
    ("size_duration", "LOW", ["duration", "length", "size", "bytes", "packet_count", "byte_count"]),
    ("infrastructure", "LOW", ["switch_id", "port", "mac", "eth_", "vlan", "table_id", "cookie", "timestamp",
                               "time", "seq", "sequence", "order", "index", "id"]),
]
RISK_ORDER = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]

# Features dropped whatever their importance: protocol fields that give the flood class away.
MUST_DROP = ["ip_proto", "tcp_window", "icmp_code", "icmp_type", "tcp_flags", "transport_protocol",
             "udp_len", "udp_checksum"]
# Features specific to one protocol.
PROTOCOL_SPECIFIC = ["tcp_urgent", "tcp_options_len", "ip_version", "ip_frag_offset", "eth_type"]

TREE_DEPTH = 10
TREE_MIN_LEAF = 2
SEED = 42
TEST_SHARE = 0.3
SPLIT_BITS = (12, 24)  # leading bits of a row's hash that narrow down where a split cuts


def leakage_screen(cardinality: DataFrame, lists=SCREEN_LISTS) -> DataFrame:
    """Per (dataset, column) of a cardinality profile: matched pattern lists and the highest risk."""
    name = F.lower(F.col("column"))
    hits = [F.when(reduce(lambda a, b: a | b, [name.contains(p) for p in pats]), F.lit(lst))
            for lst, _, pats in lists]
    risk_of = {lst: risk for lst, risk, _ in lists}
    out = cardinality.select("dataset", "column", "cardinality", F.array_compact(F.array(*hits)).alias("lists"))
    risk = F.lit(None).cast("string")
    for level in reversed(RISK_ORDER):
        names = [lst for lst, r in risk_of.items() if r == level]
        risk = F.when(F.exists("lists", lambda x: x.isin(*names)), F.lit(level)).otherwise(risk)
    return out.withColumn("risk", risk)


def rank_encode(df: DataFrame, column: str) -> DataFrame:
    """Replace a string column by its 0-based rank among the sorted distinct values (null -> 'nan')."""
    text = F.coalesce(F.col(column), F.lit("nan"))
    values = df.select(text.alias("_v")).distinct().orderBy("_v")
    ranks = with_row_numbers(values, "_r", materialize_input=True).select("_v", (F.col("_r") - 1).cast("int").alias("_rank"))
    out = df.withColumn("_v", text).join(maybe_broadcast(ranks), "_v", "left")
    return out.withColumn(column, F.col("_rank")).drop("_v", "_rank")


def rank_encode_all(df: DataFrame, columns: list[str]) -> DataFrame:
    """``rank_encode`` of several string columns with one sort and one written rank table.

    The (column, value) pairs of all columns are de-duplicated, sorted and
    numbered together; a value's rank is its position minus the first
    position of its column.
    """
    if not columns:
        return df
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("_c"), F.coalesce(F.col(f"`{c}`"), F.lit("nan")).alias("_v")) for c in columns]))
        .alias("p")).select("p._c", "p._v").distinct().orderBy("_c", "_v")
    numbered = with_row_numbers(pairs, "_pos", materialize_input=True)
    firsts = numbered.groupBy("_c").agg(F.min("_pos").alias("_first"))
    ranks = maybe_broadcast(numbered.join(firsts, "_c").select(
        "_c", "_v", (F.col("_pos") - F.col("_first")).cast("int").alias("_rank")))
    out = df
    for c in columns:
        one = ranks.filter(F.col("_c") == c).select(F.col("_v").alias(f"_v_{c}"), F.col("_rank").alias(f"_r_{c}"))
        out = out.withColumn(f"_v_{c}", F.coalesce(F.col(f"`{c}`"), F.lit("nan"))).join(one, f"_v_{c}", "left") \
                 .withColumn(c, F.col(f"_r_{c}")).drop(f"_v_{c}", f"_r_{c}")
    return out


def encode_for_probe(df: DataFrame, identifiers: list[str] = IDENTIFIER_COLUMNS,
                     keep: list[str] = ("row_no",)) -> DataFrame:
    """Drop run_id and identifiers, rank-encode strings, set numeric nulls, NaN and infinities to 0.

    Labels pass unchanged.  Column order is kept.
    """
    drop = [c for c in ["run_id", *identifiers] if c in df.columns]
    out = df.drop(*drop)
    strings = [f.name for f in out.schema.fields if isinstance(f.dataType, T.StringType)
               and f.name not in LABELS and f.name not in keep]
    out = rank_encode_all(out, strings)
    for f in out.schema.fields:
        if f.name in LABELS or f.name in keep or f.name in strings:
            continue
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(f"`{f.name}`")
            out = out.withColumn(f.name, F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), 0.0)
                                 .otherwise(c).cast(f.dataType))
        elif isinstance(f.dataType, NUMERIC):
            out = out.withColumn(f.name, F.coalesce(F.col(f"`{f.name}`"), F.lit(0)).cast(f.dataType))
    order = [c for c in df.columns if c in out.columns]
    return out.select(*order)


def numeric_features(df: DataFrame, identifiers: list[str] = IDENTIFIER_COLUMNS) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)
            and f.name not in LABELS and f.name not in identifiers and f.name not in ("run_id", "row_no")]


def feature_stats_by_class(df: DataFrame, target: str = "Label_binary",
                           identifiers: list[str] = IDENTIFIER_COLUMNS) -> DataFrame:
    """Per numeric feature and class: rows, mean, sample deviation, range and distinct values,
    with the perfect-separation flag (every class holds exactly one value) of the feature."""
    feats = numeric_features(df, identifiers)
    rows = df.filter(F.col(target).isNotNull())
    long = rows.select(F.col(target).alias("class"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"`{f}`").cast("double").alias("v")) for f in feats])).alias("e"))
    long = long.select("e.feature", "class", "e.v")
    stats = long.groupBy("feature", "class").agg(
        F.count("*").alias("rows"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"), F.count_distinct("v").alias("distinct"))
    w = Window.partitionBy("feature")
    single = F.when(F.col("distinct") == 1, F.col("min"))
    stats = stats.withColumns({
        "_classes": F.count("*").over(w),
        "_ones": F.sum((F.col("distinct") == 1).cast("int")).over(w),
        "_vals": F.size(F.collect_set(single).over(w)),
    })
    perfect = (F.col("_classes") >= 2) & (F.col("_ones") == F.col("_classes"))
    return stats.select("feature", F.col("class").cast("int").alias("class"), "rows", "mean",
                        F.when(F.col("rows") > 0, F.col("std")).alias("std"), "min", "max", "distinct",
                        perfect.alias("perfect_separation"), (perfect & (F.col("_vals") > 1)).alias("differs_across_classes"))


def stratified_split(df: DataFrame, target: str = "Label_binary", test_share: float = TEST_SHARE,
                     seed: int = SEED) -> DataFrame:
    """Exact, repeatable stratified split of rows with a ``row_no``: adds ``split``.

    Each class's rows are ordered by a seeded hash of ``row_no`` (ties by
    row_no); the first floor(test_share * n + 0.5) are 'test'.  Only the last
    of them has to be found: counts of the hash's leading bits narrow it down
    twice, and the few rows left are ranked.  All rows are then compared with
    it, so they are neither sorted nor shuffled, and the result does not
    depend on partitioning.
    """
    place = F.struct(F.xxhash64(F.lit(seed), F.col("row_no")).alias("hash"), F.col("row_no").alias("row_no"))
    rows = df.filter(F.col(target).isNotNull())
    left = rows.select(F.col(target).alias("_class"), place.alias("_place"))
    cut = left.groupBy("_class").agg(F.floor(F.lit(test_share) * F.count("*") + F.lit(0.5)).alias("_rank"))
    for bits in SPLIT_BITS:
        bucket = F.shiftright(F.col("_place.hash"), 64 - bits)
        counts = left.groupBy("_class", bucket.alias("_bucket")).agg(F.count("*").alias("_n"))
        before = F.sum("_n").over(Window.partitionBy("_class").orderBy("_bucket")) - F.col("_n")
        cut = (counts.withColumn("_before", before).join(maybe_broadcast(cut), "_class")
               .filter((F.col("_rank") > F.col("_before")) & (F.col("_rank") <= F.col("_before") + F.col("_n")))
               .select("_class", (F.col("_rank") - F.col("_before")).alias("_rank"), "_bucket"))
        cut = materialize(cut)
        left = left.join(maybe_broadcast(cut.drop("_rank")), "_class").filter(bucket == F.col("_bucket")).drop("_bucket")
        cut = cut.drop("_bucket")
    ranked = left.withColumn("_at", F.row_number().over(Window.partitionBy("_class").orderBy("_place")))
    last = ranked.join(maybe_broadcast(cut), "_class").filter(F.col("_at") == F.col("_rank")).select("_class", F.col("_place").alias("_last"))
    out = rows.join(maybe_broadcast(last), F.col(target) == F.col("_class"), "left")
    return out.withColumn("split", F.when(place <= F.col("_last"), "test").otherwise("train")).drop("_class", "_last")


def probe_tree(train: DataFrame, features: list[str], target: str, depth: int = TREE_DEPTH,
               min_leaf: int = TREE_MIN_LEAF, seed: int = SEED):
    """Fit the probe decision tree on rows with a numeric ``target``; returns (model, assembler)."""
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep")
    data = assembler.transform(train).withColumn("_label", F.col(target).cast("double"))
    tree = DecisionTreeClassifier(featuresCol="_features", labelCol="_label", maxDepth=depth,
                                  minInstancesPerNode=min_leaf, seed=seed)
    return tree.fit(data), assembler


def predict(model, assembler, rows: DataFrame, target: str) -> DataFrame:
    """(row_no, actual, prediction) for ``rows``."""
    scored = model.transform(assembler.transform(rows))
    return scored.select("row_no", F.col(target).cast("int").alias("actual"),
                         F.col("prediction").cast("int").alias("prediction"))


def tree_rules(model, features: list[str], max_depth: int = 3) -> str:
    """The fitted tree's rules as text, conditions down to ``max_depth`` levels, with feature names.

    MLlib prints one condition per line, indented one space per level.
    """
    lines = model.toDebugString.splitlines()[1:]
    if not lines:
        return ""
    base = min(len(x) - len(x.lstrip(" ")) for x in lines if x.strip())
    keep = []
    for line in lines:
        level = len(line) - len(line.lstrip(" ")) - base
        text = line.strip()
        if text.startswith(("If", "Else")) and level >= max_depth:
            continue
        if text.startswith("Predict") and level > max_depth:
            continue
        for i in range(len(features) - 1, -1, -1):
            line = line.replace(f"feature {i} ", f"{features[i]} ")
        keep.append(line)
    return "\n".join(keep)


def importances(model, features: list[str], spark) -> DataFrame:
    """(feature, importance) of a fitted tree; all 0 for a single leaf."""
    values = model.featureImportances.toArray().tolist()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, values)], "feature string, importance double")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("actual", "prediction").agg(F.count("*").alias("rows"))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per class precision, recall, F1 and support, plus macro, weighted and accuracy rows."""
    cm = confusion
    actual = cm.groupBy(F.col("actual").alias("c")).agg(F.sum("rows").alias("_support"))
    predicted = cm.groupBy(F.col("prediction").alias("c")).agg(F.sum("rows").alias("_pred"))
    correct = cm.filter(F.col("actual") == F.col("prediction")).select(F.col("actual").alias("c"), F.col("rows").alias("_tp"))
    classes = actual.select("c").union(predicted.select("c")).distinct()
    per = classes.join(actual, "c", "left").join(predicted, "c", "left").join(correct, "c", "left").fillna(0)

    def div(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))
    p, r = div(F.col("_tp"), F.col("_pred")), div(F.col("_tp"), F.col("_support"))
    per = per.select(F.col("c").cast("string").alias("class"), p.alias("precision"), r.alias("recall"),
                     F.col("_support").cast("long").alias("support"), F.col("_tp"))
    per = per.withColumn("f1", div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    tot = per.agg(F.sum("support").alias("n"), F.sum("_tp").alias("tp"), F.count("*").alias("k"),
                  F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                  F.sum(F.col("precision") * F.col("support")).alias("wp"),
                  F.sum(F.col("recall") * F.col("support")).alias("wr"),
                  F.sum(F.col("f1") * F.col("support")).alias("wf"))
    n = F.col("n")
    acc = div(F.col("tp"), n)
    def row(name, p_, r_, f_):
        return F.struct(F.lit(name).alias("class"), p_.alias("precision"), r_.alias("recall"), f_.alias("f1"),
                        n.cast("long").alias("support"))
    summary = tot.select(F.explode(F.array(
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", div(F.col("wp"), n), div(F.col("wr"), n), div(F.col("wf"), n)),
        row("accuracy", acc, acc, acc))).alias("s")).select("s.*")
    return per.select("class", "precision", "recall", "f1", "support").unionByName(summary)


def risk_of_importance(imp) -> F.Column:
    return (F.when(imp > 0.8, "CRITICAL").when(imp > 0.5, "HIGH").when(imp > 0.2, "MEDIUM")
             .when(imp > 0.05, "LOW").otherwise("MINIMAL"))


def rank_feature_risk(imps: DataFrame) -> DataFrame:
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return imps.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance",
                       risk_of_importance(F.col("importance")).alias("risk"))


def prune_decisions(imps: DataFrame) -> DataFrame:
    """Per feature, first match wins: must_drop, protocol_specific, consider_dropping or safe."""
    imp, name = F.col("importance"), F.col("feature")
    decision = (F.when((imp > 0.2) | name.isin(*MUST_DROP), "must_drop")
                 .when(name.isin(*PROTOCOL_SPECIFIC), "protocol_specific")
                 .when(imp > 0.05, "consider_dropping").otherwise("safe"))
    reason = (F.when(imp > 0.2, F.format_string("importance %.4f above 0.2", imp))
               .when(name.isin(*MUST_DROP), F.lit("protocol field that identifies the attack class"))
               .when(name.isin(*PROTOCOL_SPECIFIC), F.lit("field specific to one protocol"))
               .when(imp > 0.05, F.format_string("importance %.4f above 0.05", imp))
               .otherwise(F.lit("low importance, not a known protocol field")))
    return imps.select("feature", "importance", decision.alias("decision"), reason.alias("reason"),
                       (decision != "safe").alias("dropped"))


def drop_leaky(df: DataFrame, decisions: DataFrame) -> DataFrame:
    """``df`` without the features the decisions drop (the decision table is a few rows)."""
    dropped = [r["feature"] for r in decisions.filter("dropped").select("feature").collect()]
    return df.drop(*dropped)


def leakage_grade(accuracy: F.Column, top1: F.Column, top3: F.Column, zero_share: F.Column) -> dict[str, F.Column]:
    """Indicators and overall risk from accuracy and importance concentration."""
    indicators = F.array_compact(F.array(
        F.when(accuracy > 0.99, F.lit("CRITICAL: accuracy above 0.99"))
         .when(accuracy > 0.95, F.lit("HIGH: accuracy above 0.95"))
         .when(accuracy > 0.90, F.lit("MEDIUM: accuracy above 0.90")),
        F.when(top3 > 0.9, F.lit("CRITICAL: top 3 features hold over 0.9 of importance"))
         .when(top3 > 0.8, F.lit("HIGH: top 3 features hold over 0.8 of importance")),
        F.when(top1 > 0.8, F.lit("CRITICAL: one feature holds over 0.8 of importance"))
         .when(top1 > 0.5, F.lit("HIGH: one feature holds over 0.5 of importance")),
        F.when(zero_share > 0.7, F.lit("MEDIUM: over 70% of features have zero importance"))))
    level = (F.when(F.exists(indicators, lambda x: x.startswith("CRITICAL")), "CRITICAL")
              .when(F.exists(indicators, lambda x: x.startswith("HIGH")), "HIGH")
              .when(accuracy > 0.85, "MEDIUM").otherwise("LOW"))
    return {"indicators": indicators, "risk": level}
