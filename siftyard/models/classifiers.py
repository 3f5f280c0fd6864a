"""Per-group nearest-centroid classifiers on precomputed feature vectors.

Each model is a linear head that predicts the label with the nearest centroid. The weights come from
one aggregation, so any number of models train in a single pass, regardless of group skew.
The models are stored as a table with one row per group and label.
"""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, struct, when

from siftyard.functions.columns import ColumnOrName, as_column
from siftyard.functions.numbers import share
from siftyard.functions.vectors import squared_distance
from siftyard.models.datasets import assign_label_ids
from siftyard.plans.evaluation import evaluate_once
from siftyard.plans.skew import skew_aware_join

# Models with up to this many weights in total (8 MB) are shipped to every task.
MOST_SHARED_WEIGHTS = 1_000_000
_SCORES_AT_ONCE = 4_000_000


def fit_classifiers(
    df: DataFrame, group: str, label: str, vector: str, dims: int
) -> DataFrame:
    """Fit one classifier per group and return ``(group, label, label_id, examples, centre)``.

    The input must have valid vectors and no nulls.
    """
    centroid = expr(
        f"array({', '.join(f'sum(`{vector}`[{i}]) / count(*)' for i in range(dims))})"
    )
    centroids_df = df.groupBy(group, col(label).alias("label")).agg(
        count("*").alias("examples"), centroid.alias("centre")
    )
    return assign_label_ids(centroids_df, group, "label")


def predict_labels(
    df: DataFrame, models_df: DataFrame, key: str, group: str, vector: str, dims: int
) -> DataFrame:
    """Replace each row's vector with the ``predicted_label`` from its group's model.

    Vectors must be valid or null. The prediction is null for a null vector or a group without a
    model, and ties go to the first label. Small models are applied without shuffling the input;
    larger ones are joined as a table.
    """
    max_classes = MOST_SHARED_WEIGHTS // dims
    centroids_df = models_df.selectExpr(group, "label AS _label", "centre AS _centre")
    centroid_rows = centroids_df.orderBy(group, "_label").take(max_classes + 1)
    passthrough_cols = [name for name in df.columns if name != vector]
    if len(centroid_rows) <= max_classes:
        prediction = _nearest_centroid_label(centroid_rows, group, vector).cast(
            models_df.schema["label"].dataType
        )
        return df.select(*passthrough_cols, prediction.alias("predicted_label"))
    candidates_df = evaluate_once(
        skew_aware_join(df, centroids_df, group, spread_by=key, how="left"),
        _distance=squared_distance(vector, "_centre"),
    )
    nearest = F.min(when(col("_distance").isNotNull(), struct("_distance", "_label")))
    return candidates_df.groupBy(*passthrough_cols).agg(
        nearest["_label"].alias("predicted_label")
    )


def accuracy(prediction: ColumnOrName, label: ColumnOrName) -> Column:
    """Aggregate to the fraction of correct predictions. A null prediction counts as incorrect."""
    return share(as_column(prediction) == as_column(label))


def _nearest_centroid_label(
    centroid_rows: list[Row], group: str, vector: str
) -> Column:
    """Return the nearest centroid's label as a string.

    ``centroid_rows`` must be sorted ``(group, label, centre)`` rows.
    """
    models_by_group = {}
    for group_name, group_rows in groupby(centroid_rows, key=lambda row: row[0]):
        _, labels, centroids = zip(*group_rows)
        models_by_group[group_name] = np.array(
            list(map(str, labels)), dtype=object
        ), np.array(centroids)

    @arrow_udf("string")
    def predict(groups: pa.Array, vectors: pa.Array) -> pa.Array:
        predictions = np.full(len(groups), None)
        for group_name in models_by_group.keys() & groups.unique().to_pylist():
            labels, centroids = models_by_group[group_name]
            row_indices = pc.indices_nonzero(
                pc.and_(pc.equal(groups, group_name), vectors.is_valid())
            )
            num_chunks = 1 + len(row_indices) * len(labels) // _SCORES_AT_ONCE
            for chunk in np.array_split(row_indices.to_numpy(), num_chunks):
                features = (
                    vectors.take(chunk)
                    .flatten()
                    .to_numpy()
                    .reshape(-1, centroids.shape[1])
                )
                scores = features @ centroids.T - (centroids**2).sum(axis=1) / 2
                predictions[chunk] = labels[scores.argmax(axis=1)]
        return pa.array(predictions, pa.string())

    return predict(group, vector)
