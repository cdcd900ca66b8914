"""Fit gradient-boosted trees with ``pyspark.ml`` and convert them to the registry format.

Large tables use ``binned_boosting``, which builds the same kind of trees at a lower cost per row.
A trained model is then scored, gated and explained by the same code as any registered one.
"""

import math
from collections import defaultdict

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession

from stayfold.errors import ModelError
from stayfold.features.engineering import ENGINEERED_FEATURES
from stayfold.features.preprocessing import MISSING_CATEGORY
from stayfold.features.trailing import TRAILING_FEATURES
from stayfold.functions.columns import derive
from stayfold.kernels.trees import Ensemble, ModelInput, Node
from stayfold.models.binned_boosting import fit_binned
from stayfold.models.configs import ModelConfig
from stayfold.models.registry import Model
from stayfold.operators.ranks import compute_column_medians
from stayfold.sources.files import join
from stayfold.sources.scratch import create_scratch_dir

# Each level of each tree takes one pass with this many tasks, subject to the rows-per-task bounds.
# Subsampling depends on partitioning, so the task count must not depend on the cluster.
DEFAULT_TASKS = 8
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 1_000_000
CHECKPOINT_TREES = 5
# Below this row count, startup overhead dominates each pass, and JVM tasks start faster.
BINNED_ROWS_SETTING = "spark.stayfold.training.binnedFromRows"
BINNED_ROWS = 250_000


def fit_preprocessing(
    train_df: DataFrame, config: ModelConfig
) -> tuple[ModelInput, ...]:
    """Fit median imputation for numeric features and one-hot encoding for categorical ones."""
    non_null_features = (*ENGINEERED_FEATURES, *TRAILING_FEATURES)
    medians = compute_column_medians(
        train_df, [name for name in config.numeric if name not in non_null_features]
    )
    category_exprs = [
        f"coalesce({name}, '{MISSING_CATEGORY}') AS {name}"
        for name in config.categorical
    ]
    categories = (
        train_df.selectExpr(*category_exprs)
        .unpivot([], None, "feature", "category")
        .distinct()
        .collect()
    )
    numeric_inputs = [
        ModelInput(name, name, None, medians.get(name, 0.0)) for name in config.numeric
    ]
    one_hot_inputs = [
        ModelInput(
            f"{feature}={value}",
            feature,
            value,
            1.0 if value == MISSING_CATEGORY else None,
        )
        for feature, value in sorted(categories)
    ]
    return (*numeric_inputs, *one_hot_inputs)


def fit_model(train_df: DataFrame, config: ModelConfig) -> Model:
    """Fit a model on all of ``train_df``. Materialize it first, as it is read several times."""
    spark = train_df.sparkSession
    row_count, label_sum = train_df.selectExpr(
        "count(*)", f"sum({config.target})"
    ).first()
    if not row_count or (config.is_classifier and label_sum in (0, row_count)):
        raise ModelError(
            f"{config.name} needs training rows, and a classifier both classes"
        )
    inputs = fit_preprocessing(train_df, config)

    class_weights = (1.0, 1.0)
    if config.balance_classes:
        class_weights = (
            row_count / 2 / float(row_count - label_sum),
            row_count / 2 / float(label_sum),
        )
    if row_count >= int(spark.conf.get(BINNED_ROWS_SETTING, str(BINNED_ROWS))):
        return Model(config.name, fit_binned(train_df, inputs, config, class_weights))

    weight = f"if({config.target} = 1, {class_weights[1]}D, {class_weights[0]}D)"
    examples_df = vectorise(
        _repartition_deterministically(train_df, row_count), inputs
    ).selectExpr(
        "features", f"double({config.target}) AS label", f"double({weight}) AS weight"
    )
    estimator = (GBTClassifier if config.is_classifier else GBTRegressor)(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.learning_rate,
        subsamplingRate=config.subsample,
        seed=config.seed,
        weightCol="weight",
        checkpointInterval=CHECKPOINT_TREES,
    )
    scratch_dir = create_scratch_dir(spark, "trees")
    # Checkpoint to truncate the lineage, which is otherwise serialized with every task of every
    # pass and recomputed if an executor is lost.
    gbt_model = estimator.fit(examples_df.checkpoint())
    return Model(config.name, as_ensemble(spark, gbt_model, inputs, scratch_dir))


def vectorise(df: DataFrame, inputs: tuple[ModelInput, ...]) -> DataFrame:
    """Add the ``features`` vector defined by ``fit_preprocessing``. One-hot encoding is sparse."""
    numeric_exprs = {}
    category_exprs = {}
    categories = defaultdict(list)
    for model_input in inputs:
        name = f"_input_{model_input.field}"
        if model_input.category is None:
            numeric_exprs[name] = (
                f"coalesce(nanvl(double({model_input.feature}), NULL), {model_input.fill}D)"
            )
        else:
            # Prefix the labels: the encoder uses them as output names and rejects empty ones.
            category_exprs[name] = (
                f"'=' || coalesce({model_input.feature}, '{MISSING_CATEGORY}')"
            )
            categories[name].append(f"={model_input.category}")
    encoded_df = derive(df, **numeric_exprs, **category_exprs)
    one_hot_columns = [f"{name}_indicators" for name in category_exprs]
    for name, output_column in zip(category_exprs, one_hot_columns):
        indexer = StringIndexerModel.from_labels(
            categories[name], name, f"{name}_place", "keep"
        )
        indexed_df = indexer.transform(encoded_df)
        encoder = OneHotEncoder(inputCol=f"{name}_place", outputCol=output_column)
        encoded_df = encoder.fit(indexed_df).transform(indexed_df)
    assembler = VectorAssembler(
        inputCols=[*numeric_exprs, *one_hot_columns], outputCol="features"
    )
    # Clear the metadata so that trees split every input on a threshold, as the registry's trees do.
    assembled_df = assembler.transform(encoded_df).withMetadata("features", {})
    return assembled_df.select(*df.columns, "features")


def as_ensemble(
    spark: SparkSession,
    gbt_model: GBTClassificationModel | GBTRegressionModel,
    inputs: tuple[ModelInput, ...],
    scratch_dir: str,
) -> Ensemble:
    """Save ``gbt_model`` under ``scratch_dir`` and build an ``Ensemble`` from its node table."""
    model_path = join(scratch_dir, "fitted")
    gbt_model.write().save(model_path)
    # The tree outputs of Spark's classifier sum to half the log-odds.
    scale = 2 if isinstance(gbt_model, GBTClassificationModel) else 1
    tree_weights = [scale * weight for weight in gbt_model.treeWeights]
    trees: list[list[Node]] = [[] for _ in tree_weights]
    nodes_df = spark.read.parquet(join(model_path, "data")).selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.prediction",
        "nodeData.rawCount AS cover",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS input",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
    )
    for row in sorted(nodes_df.collect(), key=lambda node: (node.tree, node.id)):
        trees[row.tree].append(_as_node(row, inputs, tree_weights[row.tree]))
    return Ensemble(0.0, inputs, tuple(map(tuple, trees)))


def _repartition_deterministically(train_df: DataFrame, row_count: int) -> DataFrame:
    """Partition using only booking id and row count, so a seed gives the same model anywhere."""
    min_tasks = math.ceil(row_count / MAX_ROWS_PER_TASK)
    max_tasks = math.ceil(row_count / MIN_ROWS_PER_TASK)
    num_tasks = max(min_tasks, min(DEFAULT_TASKS, max_tasks))
    return train_df.repartition(num_tasks, "booking_id").sortWithinPartitions(
        "booking_id"
    )


def _as_node(row: Row, inputs: tuple[ModelInput, ...], weight: float) -> Node:
    if row.left < 0:
        return Node(None, None, None, None, weight * row.prediction, row.cover)
    return Node(
        inputs[row.input].name, row.threshold, row.left, row.right, None, row.cover
    )
