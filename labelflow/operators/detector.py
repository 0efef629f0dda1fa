"""An attack detector for two-way flows, tested on source addresses it has never seen."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.operators.joins import maybe_broadcast
from labelflow.operators.ordering import with_row_numbers
from labelflow.schemas import BIFLOW_FEATURES

FEATURES = [c for c in BIFLOW_FEATURES if c not in ("src_ip", "dst_ip", "timestamp")]
MISSING = -1.0
LARGE = 1e18  # stands for infinity: a tree only compares


def split_by_source(flows: DataFrame, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """``flows`` with ``is_test``: true for all flows of ``test_share`` of the source addresses.

    Addresses are ordered by a seeded hash and the first ones are for
    testing, so neither row order nor partitioning changes the split.
    """
    addresses = flows.select("src_ip").distinct().withColumn("_hash", F.xxhash64(F.lit(seed), "src_ip"))
    numbered = with_row_numbers(addresses.orderBy("_hash", "src_ip"), "_no", materialize_input=True)
    size = int(numbered.count() * test_share + 0.5)
    sides = maybe_broadcast(numbered.select("src_ip", (F.col("_no") <= size).alias("is_test")))
    return flows.join(sides, "src_ip")


def _measured(flows: DataFrame) -> DataFrame:
    """The features as finite doubles."""
    def finite(name: str):
        value = F.col(name).cast("double")
        return F.when(value.isNull() | F.isnan(value), MISSING).otherwise(
            F.greatest(F.least(value, F.lit(LARGE)), F.lit(-LARGE))).alias(f"_{name}")

    return flows.select("*", *map(finite, FEATURES))


def fit_detector(flows: DataFrame, label_col: str = "Label_multi", trees: int = 20, depth: int = 8,
                 seed: int = 42) -> PipelineModel:
    """Fit a forest that predicts ``label_col``; flows without a label are left out.

    The result can be saved with ``write().save(path)``, loaded with
    ``PipelineModel.load`` and used with ``detect``.
    """
    rows = _measured(flows).where(F.col(label_col).isNotNull())
    labels = StringIndexer(inputCol=label_col, outputCol="_label", stringOrderType="alphabetAsc").fit(rows)
    vectors = VectorAssembler(inputCols=[f"_{c}" for c in FEATURES], outputCol="_features")
    forest = RandomForestClassifier(labelCol="_label", featuresCol="_features", predictionCol="_predicted", rawPredictionCol="",
                                    probabilityCol="", numTrees=trees, maxDepth=depth, seed=seed)
    fitted = forest.fit(vectors.transform(labels.transform(rows)))
    names = IndexToString(inputCol="_predicted", outputCol="predicted", labels=labels.labels)
    return PipelineModel([vectors, fitted, names])


def detect(detector: PipelineModel, flows: DataFrame) -> DataFrame:
    """``flows`` with the class that the detector gives each one as ``predicted``."""
    return detector.transform(_measured(flows)).select(*flows.columns, "predicted")


def detector_report(scored: DataFrame, label_col: str = "Label_multi") -> DataFrame:
    """Per class: flows on either side, test flows predicted as the class and correctly so, precision, recall and F1.

    ``scored`` holds all flows with ``is_test``, and ``predicted`` for those that are.
    """
    test = F.col("is_test")
    counted = scored.groupBy(F.col(label_col).alias("actual"), "is_test", "predicted").agg(F.count("*").alias("n"))
    actual = counted.where("actual is not null").groupBy(F.col("actual").alias("class")).agg(
        *[F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0)).alias(name) for name, side in (
            ("train_flows", ~test), ("test_flows", test), ("correct", test & (F.col("actual") == F.col("predicted"))))])
    predicted = counted.where("is_test and predicted is not null").groupBy(F.col("predicted").alias("class")).agg(
        F.sum("n").alias("predicted"))
    out = actual.join(predicted, "class", "left").withColumn("predicted", F.coalesce("predicted", F.lit(0)))

    def share(part, whole):
        return F.when(whole > 0, part / whole).otherwise(0.0)

    out = out.withColumns({"precision": share(F.col("correct"), F.col("predicted")),
                           "recall": share(F.col("correct"), F.col("test_flows"))})
    f1 = share(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select("class", "train_flows", "test_flows", "predicted", "correct", "precision", "recall", f1.alias("f1"))


def train_flow_detector(flows: DataFrame, model_path: str) -> DataFrame:
    """Train on 70 % of the source addresses, store the detector at ``model_path`` and report how it does on the rest."""
    from labelflow.session import materialize
    sides = materialize(split_by_source(flows))
    known = sides.where("not is_test and Label_multi is not null").select("Label_multi").distinct().limit(2).collect()
    train, test = sides.where("not is_test"), sides.where("is_test")
    if len(known) < 2:  # nothing to tell apart
        scored = test.withColumn("predicted", F.lit(known[0][0] if known else None).cast("string"))
    else:
        fit_detector(train).write().save(model_path)
        scored = detect(PipelineModel.load(model_path), test)
    parts = [train.withColumn("predicted", F.lit(None).cast("string")), scored]
    return detector_report(reduce(DataFrame.unionByName, parts))
