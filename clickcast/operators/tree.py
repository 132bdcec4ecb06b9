"""Binary decision trees on continuous features, with ``spark.ml``.

Training is ``DecisionTreeClassifier``: split candidates come from quantiles
of a bounded sample, class statistics are aggregated per (node, feature,
bin) on the executors and only those histograms reach the driver. A tree
is read back as a node table from its saved Parquet form, which is what
the rules text, the node report and shallower trees are built from.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.session import written

TreeModel = DecisionTreeClassificationModel | DecisionTreeRegressionModel
TREE_SEED = 42
DEFAULT_PARAMS = {"impurity": "entropy", "max_depth": 10, "max_bins": 10}


def vectorize(df: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """Add the ``spark.ml`` vector column ``v`` and a double label ``y``, marked as one of
    two classes, so that trainers neither look for the classes nor miss an absent one."""
    return df.withColumn("v", array_to_vector(F.col(features))).withColumn(
        "y", F.col(label).cast("double").alias("y", metadata={"ml_attr": {"type": "binary"}}))


def fit(train: DataFrame, impurity: str = "entropy", max_depth: int = 10, max_bins: int = 10,
        seed: int = TREE_SEED) -> DecisionTreeClassificationModel:
    """Fit on rows carrying ``v`` and ``y`` (see ``vectorize``). At least one
    row per child and no minimum gain, as in the classic MLlib trainer.
    Node ids of the rows are cached between levels (checkpointed every ten
    levels), so deep trees are not re-walked from the root for every row."""
    dt = DecisionTreeClassifier(featuresCol="v", labelCol="y", impurity=impurity,
                                maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=1,
                                minInfoGain=0.0, seed=seed, cacheNodeIds=True)
    return dt.fit(train)


def fit_full_leaves(train: DataFrame, impurity: str, max_depth: int, max_bins: int,
                    seed: int = TREE_SEED) -> TreeModel:
    """Like ``fit``, but sibling leaves of one class stay apart where the
    trainer allows it, so that their shares of class 1 still differ.

    The classifier merges such siblings. Gini impurity of two classes is twice
    the variance of the 0/1 label, so a regression tree on the label has the
    same splits and only merges leaves of equal shares. Entropy has no such
    counterpart and gets the classifier."""
    if impurity != "gini":
        return fit(train, impurity, max_depth, max_bins, seed)
    dt = DecisionTreeRegressor(featuresCol="v", labelCol="y", maxDepth=max_depth, maxBins=max_bins,
                               minInstancesPerNode=1, minInfoGain=0.0, seed=seed, cacheNodeIds=True)
    return dt.fit(train)


def load(path: str) -> TreeModel:
    """A saved tree of either kind."""
    return DefaultParamsReader.loadParamsInstance(path, SparkSession.getActiveSession().sparkContext)


def score(model: TreeModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``probability`` (share of class 1 among the
    training rows of the row's leaf)."""
    out = model.transform(df.drop("prediction", "probability", "rawPrediction"))
    if isinstance(model, DecisionTreeRegressionModel):
        return out.withColumn("probability", F.col("prediction")).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("double"))
    return out.withColumn("probability", vector_to_array("probability")[1]).drop("rawPrediction")


def nodes(path: str, depth: int) -> DataFrame:
    """The nodes of the tree saved at ``path``, whose depth is at most ``depth``: ``node_id``
    (in preorder), ``rows`` and ``positives`` that reached it in training, ``prediction``
    (their majority, 0 on a tie), ``feature_no`` and ``threshold`` (NULL for a leaf),
    ``is_leaf``, and ``steps``, the way from the root: each step's node and what it
    predicts, its feature and threshold, and whether the way goes ``right``.

    The tree stays a table. Each round puts the way to a node's topmost known
    forebear before its own, so a way of 2^k steps takes k joins."""
    spark = SparkSession.getActiveSession()
    stats = F.col("impurityStats")
    positives = F.when(F.size(stats) > 1, F.round(stats[1])).otherwise(0).cast("long")
    leaf = F.col("leftChild") < 0
    saved = spark.read.parquet(f"{path}/data").select(
        F.col("id").alias("node_id"), F.col("rawCount").cast("long").alias("rows"), positives.alias("positives"),
        (2 * positives > F.col("rawCount")).cast("double").alias("prediction"), leaf.alias("is_leaf"), "leftChild", "rightChild",
        F.when(~leaf, F.col("split.featureIndex") + 1).cast("int").alias("feature_no"),
        F.when(~leaf, F.get("split.leftCategoriesOrThreshold", F.lit(0))).alias("threshold"))
    ways = F.array(*[F.struct(F.col(c).alias("child"), F.lit(right).alias("right"))
                     for c, right in (("leftChild", False), ("rightChild", True))])
    step = F.struct("node_id", "prediction", "feature_no", "threshold", F.col("w.right").alias("right"))
    taken = saved.where("NOT is_leaf").withColumn("w", F.explode(ways)).select(
        F.col("w.child").alias("node_id"), F.col("node_id").alias("top"), F.array(step).alias("steps"))
    way = saved.select("node_id").join(taken, "node_id", "left")
    for _ in range(depth.bit_length()):
        way = written(way, "tree_ways")
        above = way.select(F.col("node_id").alias("top"), F.col("top").alias("next"), F.col("steps").alias("before"))
        way = way.join(above, "top", "left").select(
            "node_id", F.col("next").alias("top"), F.concat(F.coalesce("before", F.array()), "steps").alias("steps"))
    own = saved.drop("leftChild", "rightChild").join(way.drop("top"), "node_id")
    return written(own.withColumn("steps", F.coalesce("steps", F.array())), "tree_nodes")


def condition(feature_no: Column, right: Column, threshold: Column) -> Column:
    return F.concat(F.lit("feature "), feature_no, F.when(right, F.lit(" > ")).otherwise(F.lit(" <= ")), threshold)


def node_report(found: DataFrame) -> DataFrame:
    """The nodes with their depth and parent, without the ways to them."""
    return found.select("node_id", F.get("steps", F.size("steps") - 1)["node_id"].alias("parent_id"),
                        F.size("steps").alias("depth"), "is_leaf", "feature_no", "threshold", "rows", "positives", "prediction")


def rules(found: DataFrame) -> DataFrame:
    """One rule per leaf: the ordered conditions on its way from the root."""
    return found.where("is_leaf").select(
        F.col("node_id").alias("leaf_id"),
        F.transform("steps", lambda s: condition(s.feature_no, s.right, s.threshold)).alias("conditions"),
        F.size("steps").alias("depth"), "prediction")


def rules_text(found: DataFrame) -> DataFrame:
    """The tree as lines of nested if/else text (``value``). In preorder each node
    follows the condition that leads to it."""
    last = F.get("steps", F.size("steps") - 1)
    into = F.concat(F.repeat(F.lit("  "), F.size("steps") - 1), F.when(last.right, F.lit("Else (")).otherwise(F.lit("If (")),
                    condition(last.feature_no, last.right, last.threshold), F.lit(")"))
    ends = F.concat(F.repeat(F.lit("  "), F.size("steps")), F.lit("Predict: "), F.col("prediction"))
    lines = F.array(F.when(F.size("steps") > 0, into), F.when(F.col("is_leaf"), ends))
    return found.select("node_id", F.posexplode(lines).alias("k", "value")).where("value IS NOT NULL") \
        .orderBy("node_id", "k").select("value")


def best_stump(rows: DataFrame, n_features: int, features: str = "features",
               label: str = "label") -> DataFrame:
    """The best single gini split ``value <= v`` over every feature and every
    distinct value but the largest; ties go to the lowest feature, then the
    lowest ``v``.

    Rows are reduced to (feature, value) class counts with map-side partial
    aggregation; left-side counts are running totals over the distinct
    values of each feature, range-partitioned so a feature with very many
    distinct values spreads over many tasks.
    """
    from clickcast.operators.ranking import running_totals

    cells = rows.select(
        F.col(label).alias("y"),
        F.posexplode(F.col(features)).alias("k", "value"))
    counts = cells.groupBy("k", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == 1).alias("p"))
    totals = rows.agg(F.count(F.lit(1)).alias("N"),
                      F.count_if(F.col(label) == 1).alias("P")).first()
    n_all, p_all = float(totals["N"]), float(totals["P"])
    cum = running_totals(counts, F.col("value").asc(), ["n", "p"], ["k"])

    def gini(pos, n):
        q = pos / n
        return F.lit(1.0) - q * q - (F.lit(1.0) - q) * (F.lit(1.0) - q)

    nl, pl = F.col("n_cum").cast("double"), F.col("p_cum").cast("double")
    nr, pr = F.lit(n_all) - nl, F.lit(p_all) - pl
    parent = 1.0 - (p_all / n_all) ** 2 - (1 - p_all / n_all) ** 2 if n_all else 0.0
    gain = (F.lit(parent) - nl / F.lit(n_all) * gini(pl, nl) - nr / F.lit(n_all) * gini(pr, nr))
    cand = cum.where(F.col("n_cum") < F.lit(n_all)).select(
        (F.col("k") + 1).cast("int").alias("feature_no"), F.col("value").alias("left_max"),
        gain.alias("gain"), F.col("n_cum").cast("long").alias("left_rows"),
        (F.lit(n_all) - F.col("n_cum")).cast("long").alias("right_rows"),
        F.col("p_cum").cast("long").alias("left_positives"),
        (F.lit(p_all) - F.col("p_cum")).cast("long").alias("right_positives"))
    return cand.orderBy(F.desc("gain"), "feature_no", "left_max").limit(1)
