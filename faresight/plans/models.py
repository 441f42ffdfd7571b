"""PCA, k-means, DBSCAN and their diagnostics over the active customers.

``ModelPlan`` builds on the feature plan.  The feature table is checkpointed
once (so the session pipeline runs once, however many model passes follow),
the principal-component scores are laid out deterministically and checkpointed,
and every model reads those scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.config import SegmentationConfig
from faresight.functions.scalars import spend_per_session
from faresight.operators import (
    clustering,
    density,
    neighbors,
    profiling,
    reduction,
    rules,
    scaling,
    silhouette,
)
from faresight.operators.distributed import cut_lineage
from faresight.plans.features import DEFAULT, FeaturePlan, fares_and_seats, plan_for
from faresight.plans.profiles import SUMMARY_COLUMNS


@dataclass
class ModelPlan:
    """Lazy model pieces over one feature plan."""

    features_plan: FeaturePlan

    @property
    def config(self) -> SegmentationConfig:
        return self.features_plan.config

    @property
    def spark(self) -> SparkSession:
        return self.features_plan.tables.sessions.sparkSession

    @cached_property
    def features(self) -> DataFrame:
        return cut_lineage(self.features_plan.clean_features)

    @cached_property
    def scaling(self) -> scaling.Scaling:
        return scaling.fit_scaling(self.features, self.features_plan.feature_names)

    @cached_property
    def standardized(self) -> DataFrame:
        return self.scaling.apply(self.features)

    @cached_property
    def pca(self) -> reduction.PcaModel:
        return reduction.fit_pca(self.standardized, self.features_plan.feature_names,
                                 self.config.pca_components)

    @cached_property
    def score_names(self) -> list[str]:
        return reduction.score_names(self.pca.k)

    @cached_property
    def scores(self) -> DataFrame:
        projected = reduction.project(self.standardized, self.pca)
        return clustering.stable_layout(projected, "user_id", self.config.layout_parts)

    def fits(self, ks: Sequence[int]) -> dict[int, clustering.KMeansFit]:
        """The best of several k-means fits of the scores, for each of ``ks``."""
        return clustering.fit_kmeans(self.scores, self.score_names, ks, self.config.kmeans_seed,
                                     self.config.kmeans_starts, self.config.kmeans_max_iter)

    @cached_property
    def kmeans_fit(self) -> clustering.KMeansFit:
        return self.fits([self.config.k])[self.config.k]

    @cached_property
    def kmeans(self) -> DataFrame:
        labelled = clustering.with_clusters(self.scores, self.score_names, {"group_k_means": self.kmeans_fit})
        return cut_lineage(labelled.select("user_id", "group_k_means"))

    @cached_property
    def segments(self) -> DataFrame:
        return rules.assign_segment(self.features).select("user_id", "booking_segment")

    @cached_property
    def dbscan(self) -> DataFrame:
        return cut_lineage(density.dbscan(self.scores, self.score_names, self.config.dbscan_eps,
                                          self.config.dbscan_min_samples))

    @cached_property
    def neighbors(self) -> DataFrame:
        return cut_lineage(neighbors.nearest_neighbors(self.scores, self.score_names,
                                                       self.config.neighbors_k))

    def personas(self) -> DataFrame:
        personas = self.features_plan.tables.personas
        if personas is None:
            raise ValueError("the personas table was not loaded")
        return personas

    @cached_property
    def named(self) -> DataFrame:
        """``(user_id, group_k_means, cluster_name)``; names are NULL where no personas table was loaded."""
        if self.features_plan.tables.personas is None:
            return self.kmeans.withColumn("cluster_name", F.lit(None).cast("string"))
        return rules.cluster_offers(self.kmeans, self.personas()) \
                    .select("user_id", "group_k_means", "cluster_name")

    @cached_property
    def value_scores(self) -> DataFrame:
        cols = [c for c, _ in self.config.value_weights]
        scaled = scaling.min_max_scale(self.features, cols)
        return scaling.value_score(scaled, self.config.value_weights)

    @cached_property
    def segmented(self) -> DataFrame:
        """The 23-column segmented customer table."""
        out = (rules.assign_segment(self.features)
               .join(self.named, "user_id", "left")
               .join(self.value_scores, "user_id", "left")
               .join(self.dbscan.select("user_id", "group_dbscan"), "user_id", "left"))
        return out.select(*SEGMENTED_COLUMNS)

    @cached_property
    def with_clusters(self) -> DataFrame:
        """Feature table with k-means labels and the spend-per-session score."""
        return (self.features.join(self.kmeans, "user_id")
                .withColumn("value_score",
                            spend_per_session("money_spent_hotel", "num_sessions")))


SEGMENTED_COLUMNS = (
    "user_id", "num_clicks", "num_sessions", "avg_session_duration", "avg_bags", "age",
    "birthdate", "gender", "married", "has_children", "home_country", "num_trips",
    "num_flights", "money_spent_hotel", "time_after_booking", "avg_km_flown", "perk",
    "avg_nights_per_trip", "group_k_means", "cluster_name", "value_score",
    "booking_segment", "group_dbscan",
)

def model_plan(spark: SparkSession, source, config: SegmentationConfig = DEFAULT,
               with_personas: bool = False) -> ModelPlan:
    return ModelPlan(plan_for(spark, source, config, with_personas=with_personas))


def pca_scores(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Twelve principal-component scores of each active customer's standardised features."""
    m = model_plan(spark, source, config)
    return m.scores.select("user_id", *m.score_names)


def pca_variance(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Explained-variance ratio per component, running total, and whether it reaches 95%."""
    m = model_plan(spark, source, config)
    return reduction.variance_table(spark, m.pca, config.variance_target)


def pca_loadings(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Absolute weight of each feature in each component."""
    return reduction.loadings_table(spark, model_plan(spark, source, config).pca)


def kmeans_clusters(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """k-means cluster of each active customer in PCA space."""
    return model_plan(spark, source, config).kmeans


def segments_with_added_features(spark: SparkSession, source,
                                 config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Scores and clusters from the feature table with mean fare and seats added.

    Every numeric column of the table takes part, so further columns need only
    a function in ``added``.
    """
    m = ModelPlan(plan_for(spark, source, config, added=(fares_and_seats,)))
    return clustering.with_clusters(m.scores, m.score_names, {"group_k_means": m.kmeans_fit})


def cluster_names(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Persona name of each customer's k-means cluster, from the personas table."""
    return model_plan(spark, source, config, with_personas=True).named


def cluster_offers(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Main and backup offer of each customer's k-means cluster, from the personas table."""
    m = model_plan(spark, source, config, with_personas=True)
    return rules.cluster_offers(m.kmeans, m.personas()).select(
        "user_id", "group_k_means", "cluster_name", "main_offer", "backup_offer")


def silhouette_sweep(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Mean silhouette of k-means fits for each k of the sweep, from one distance pass.

    Every k gets as many starts as the clustering that all other jobs use.
    """
    m = model_plan(spark, source, config)
    fits = {f"k{k}": fit for k, fit in m.fits(config.sweep_ks).items()}
    table = cut_lineage(clustering.with_clusters(m.scores, m.score_names, fits))
    scored = silhouette.silhouette(table, m.score_names, list(fits))
    return scored.select(F.substring("labeling", 2, 9).cast("int").alias("k"), "silhouette",
                         "users", "clusters")


def kmeans_silhouette(spark: SparkSession, source,
                      config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Mean silhouette of the configured k-means clustering."""
    m = model_plan(spark, source, config)
    points = m.scores.join(m.kmeans, "user_id")
    return silhouette.silhouette(points, m.score_names, ["group_k_means"]).select(
        F.lit(config.k).alias("k"), "silhouette", "users", "clusters")


def _segment_points(m: ModelPlan) -> DataFrame:
    labels = rules.rule_labels(rules.SEGMENT_RULES)
    code = F.create_map(*[x for i, s in enumerate(labels) for x in (F.lit(s), F.lit(i))])
    return m.scores.join(m.segments, "user_id").withColumn(
        "segment_code", F.element_at(code, F.col("booking_segment")))


def silhouette_by_segment(spark: SparkSession, source,
                          config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Exact mean silhouette of the booking segments in PCA space."""
    m = model_plan(spark, source, config)
    scored = silhouette.silhouette(_segment_points(m), m.score_names, ["segment_code"])
    return scored.select("silhouette", "users", F.col("clusters").alias("segments"))


def sampled_silhouette_by_segment(spark: SparkSession, source,
                                  config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Booking-segment silhouette estimated from a bounded uniform sample of customers."""
    m = model_plan(spark, source, config)
    return silhouette.sampled_silhouette(_segment_points(m), m.score_names, "segment_code",
                                         config.silhouette_sample)


def nearest_neighbors(spark: SparkSession, source,
                      config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Each customer's nearest customers in PCA space, itself included."""
    return model_plan(spark, source, config).neighbors


def k_distance_curve(spark: SparkSession, source,
                     config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Sorted k-th neighbour distance of every customer, to choose the DBSCAN radius."""
    m = model_plan(spark, source, config)
    return neighbors.k_distance_curve(m.neighbors, config.neighbors_k)


def dbscan_clusters(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Density clusters of active customers in PCA space; noise is -1."""
    return model_plan(spark, source, config).dbscan


def dbscan_summary(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Size and core count of each DBSCAN cluster and of the noise group."""
    d = model_plan(spark, source, config).dbscan
    return d.groupBy("group_dbscan").agg(F.count(F.lit(1)).alias("users"),
                                         F.count_if("is_core").alias("core_users"))


def cluster_crosstabs(spark: SparkSession, source,
                      config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Customers per k-means cluster by perk and by encoded gender, empty cells 0.

    Long form: ``(dimension, group_k_means, value, users)``.
    """
    m = model_plan(spark, source, config)
    table = m.with_clusters.withColumn("gender", F.col("gender").cast("string"))
    perk = profiling.crosstab(table, "group_k_means", "perk",
                              values=rules.rule_labels(rules.PERK_RULES))
    gender = profiling.crosstab(table, "group_k_means", "gender", values=["0", "1"])
    return (perk.select(F.lit("perk").alias("dimension"), "group_k_means",
                        F.col("perk").alias("value"), "users")
            .unionByName(gender.select(F.lit("gender").alias("dimension"), "group_k_means",
                                       F.col("gender").alias("value"), "users")))


def cluster_demographics(spark: SparkSession, source,
                         config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Customers per k-means cluster by gender and children, and also by home country.

    ``breakdown`` tells the two tables apart; ``home_country`` is NULL in the first.
    """
    m = model_plan(spark, source, config)
    t = m.with_clusters
    two = profiling.crosstab_multi(t, "group_k_means", ["gender", "has_children"])
    three = profiling.crosstab_multi(t, "group_k_means", ["gender", "has_children",
                                                          "home_country"])
    return (two.select(F.lit("gender, has_children").alias("breakdown"), "group_k_means",
                       "gender", "has_children", F.lit(None).cast("int").alias("home_country"),
                       "users")
            .unionByName(three.select(F.lit("gender, has_children, home_country")
                                      .alias("breakdown"), "group_k_means", "gender",
                                      "has_children", "home_country", "users")))


def cluster_group_means(spark: SparkSession, source,
                        config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Unrounded mean of every model feature (and the simple score) per k-means cluster."""
    m = model_plan(spark, source, config)
    return profiling.group_means(m.with_clusters, "group_k_means",
                                 m.features_plan.feature_names + ["value_score"])


def cluster_summary(m: ModelPlan) -> DataFrame:
    """Rounded means per cluster name of the profile columns."""
    table = m.with_clusters.join(m.named.select("user_id", "cluster_name"), "user_id", "left")
    return profiling.rounded_means(table, "cluster_name", SUMMARY_COLUMNS)


def segment_users(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """The whole segmentation job: 23 columns per active customer."""
    return model_plan(spark, source, config, with_personas=True).segmented


def cluster_summary_report(spark: SparkSession, source,
                           config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Rounded profile per k-means cluster name, without writing it anywhere."""
    return cluster_summary(model_plan(spark, source, config, with_personas=True))


def kmeans_centres(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Each k-means cluster's centre in PCA space, its size and its within-cluster squares.

    Columns: ``group_k_means, users, within_ss, pca_0 ... pca_11``.  The centre
    is the mean of the members; ``within_ss`` sums their squared distances to it.
    """
    m = model_plan(spark, source, config)
    names = m.score_names
    joined = m.scores.join(m.kmeans, "user_id")
    centres = joined.groupBy("group_k_means").agg(
        F.count(F.lit(1)).alias("users"), *[F.avg(c).alias(c) for c in names])
    sq = None
    for c in names:
        term = F.pow(F.col(c) - F.col(f"_c_{c}"), 2)
        sq = term if sq is None else sq + term
    spread = (joined.join(F.broadcast(centres.select(
                  "group_k_means", *[F.col(c).alias(f"_c_{c}") for c in names])),
                  "group_k_means")
              .groupBy("group_k_means").agg(F.sum(sq).alias("within_ss")))
    return centres.join(spread, "group_k_means").select("group_k_means", "users", "within_ss",
                                                        *names)
