"""A saved cluster model, and the place of customers outside the cohort in it.

Scaling, components and cluster centres are fitted on active customers only and
saved as one small table.  Customers with fewer visits are then placed by the
saved model, so they never influence it, and later runs can place new visitors
without fitting again.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.config import SegmentationConfig
from faresight.operators import cleaning, clustering, reduction, scaling
from faresight.operators.distributed import cut_lineage, output_folder
from faresight.plans.features import CLEAN_COLUMNS, DEFAULT, FeaturePlan, plan_for
from faresight.plans.models import ModelPlan
from faresight.sources.versions import latest_version, new_version

_MODEL = "part string, number int, name string, numbers array<double>"


@dataclass(frozen=True)
class ClusterModel:
    """What places a customer: the features' scaling, the components and the clusters' centres."""

    scaling: scaling.Scaling
    pca: reduction.PcaModel
    centres: np.ndarray

    @classmethod
    def of(cls, plan: ModelPlan) -> ClusterModel:
        return cls(plan.scaling, plan.pca, plan.kmeans_fit.by_number())

    def save(self, spark: SparkSession, folder: str) -> str:
        """Writes the model as a new version under ``folder`` and returns the version's path."""
        features = zip(self.scaling.columns, self.scaling.means, self.scaling.deviations, self.pca.means)
        rows = [("feature", i, name, [float(x) for x in numbers]) for i, (name, *numbers) in enumerate(features)]
        for part, table in (("component", self.pca.components), ("centre", self.centres),
                            ("eigenvalues", [self.pca.eigenvalues])):
            rows += [(part, i, None, [float(x) for x in numbers]) for i, numbers in enumerate(table)]
        path = new_version(folder)
        spark.createDataFrame(rows, _MODEL).coalesce(1).write.parquet(path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ClusterModel:
        """The newest complete version under ``folder``."""
        parts: dict[str, list] = {"feature": [], "component": [], "centre": [], "eigenvalues": []}
        for row in spark.read.schema(_MODEL).parquet(latest_version(spark, folder)).orderBy("part", "number").collect():
            parts[row["part"]].append(row)
        names = tuple(r["name"] for r in parts["feature"])
        means, deviations, centred = zip(*[r["numbers"] for r in parts["feature"]])
        table = {part: np.array([r["numbers"] for r in rows]) for part, rows in parts.items() if part != "feature"}
        pca = reduction.PcaModel(names, np.array(centred), table["eigenvalues"][0], table["component"])
        return cls(scaling.Scaling(names, means, deviations), pca, table["centre"])

    def place(self, features: DataFrame, key: str = "user_id") -> DataFrame:
        """``(key, group_k_means, distance)``: the nearest centre, ties by smaller number.

        A customer that lacks a feature has NULL in both columns.
        """
        lacking = F.greatest(*[cleaning.missing(f) for f in features.schema.fields if f.name in self.scaling.columns])
        known = features.filter(~lacking)
        scores = reduction.project(self.scaling.apply(known, key), self.pca, key)
        centres, names = self.centres, reduction.score_names(self.pca.k)

        def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                squares = clustering.squared_distances(batch[names].to_numpy(dtype=float), centres)
                yield pd.DataFrame({key: batch[key], "group_k_means": squares.argmin(axis=1),
                                    "distance": np.sqrt(squares.min(axis=1))})

        placed = scores.mapInPandas(nearest, f"`{key}` long, group_k_means int, distance double")
        unplaced = features.filter(lacking).select(key, F.lit(None).cast("int").alias("group_k_means"),
                                                   F.lit(None).cast("double").alias("distance"))
        return placed.unionByName(unplaced)


def visitor_features(plan: FeaturePlan) -> DataFrame:
    """The model features of recent visitors outside the plan's cohort, without filling sparse columns."""
    everyone = FeaturePlan(plan.tables, replace(plan.config, more_than=0))
    everyone.__dict__.update(recent_core=plan.recent_core, activity=plan.activity)  # share the session scan
    table = cleaning.encode_flags(everyone.perks_with_nights).select(*CLEAN_COLUMNS)
    return table.join(plan.active, "user_id", "left_anti")


def all_user_clusters(spark: SparkSession, source, config: SegmentationConfig = DEFAULT,
                      model: str | None = None) -> DataFrame:
    """The cluster of every recent visitor, and the distance to its centre.

    The model is fitted on active customers, saved under ``model`` (by default
    beside the exports) and read again to place all others.  Columns: ``user_id,
    in_cohort, group_k_means, distance``.
    """
    plan = ModelPlan(plan_for(spark, source, config))
    folder = model or output_folder(spark, "cluster_model")
    ClusterModel.of(plan).save(spark, folder)
    saved = ClusterModel.load(spark, folder)
    others = saved.place(cut_lineage(visitor_features(plan.features_plan)))
    own = saved.place(plan.features).drop("group_k_means").join(plan.kmeans, "user_id")
    return (own.withColumn("in_cohort", F.lit(True)).unionByName(others.withColumn("in_cohort", F.lit(False)))
            .select("user_id", "in_cohort", "group_k_means", "distance"))
