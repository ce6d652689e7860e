"""Graph algorithms on the bipartite tag-class and tag-photo graphs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
)

from taglens.defaults import MIN_DISPLAY_SCORE
from taglens.operators.affinity import tag_class_counts
from taglens.operators.archive import classes_above_threshold, join_distinct_tags
from taglens.operators.components import connected_components
from taglens.operators.salting import make_salted_edge_join
from taglens.sources.scratch import broadcast_if_small, cached, materialize, release

EDGES_PER_SLICE = 50_000
STEPS_PER_CHECKPOINT = 4


def tag_class_links(
    tags: DataFrame,
    scores: DataFrame,
    min_score: float = MIN_DISPLAY_SCORE,
    min_photos: int = 2,
) -> DataFrame:
    """Return (tag, class_id, n_both, n_tag) for pairs that co-occur in at least `min_photos`."""
    return tag_class_counts(
        tags, classes_above_threshold(scores, min_score), min_photos
    )


def union_as_nodes(classes: DataFrame, tags: DataFrame) -> DataFrame:
    """Union rows keyed by `class_id` and by `tag` into one DataFrame keyed by (kind, node)."""
    value_cols = tags.drop("tag").columns
    return classes.selectExpr(
        "'class' AS kind", "string(class_id) AS node", *value_cols
    ).unionByName(tags.selectExpr("'tag' AS kind", "tag AS node", *value_cols))


def families(links: DataFrame) -> DataFrame:
    """Return the connected components as (kind, node, family, n_classes, n_tags).

    `family` is the component's lowest class ID. Tags only connect classes, so each is replaced by
    edges to its lowest class. The graph size then depends on the number of classes, not of tags.
    """
    min_class_id = F.min("class_id").over(Window.partitionBy("tag"))
    links = materialize(links.select("tag", "class_id", min_class_id.alias("lowest")))
    edges = links.filter("class_id > lowest").selectExpr(
        "class_id AS high", "lowest AS low"
    )
    roots = connected_components(edges).selectExpr("high AS class_id", "low")
    family_window = Window.partitionBy("family")
    classes = broadcast_if_small(
        links.groupBy("class_id")
        .agg(expr("count_if(class_id = lowest) AS n_tags"))
        .join(roots, "class_id", "left")
        .withColumn("family", coalesce("low", "class_id"))
        .select(
            "class_id",
            "family",
            count("*").over(family_window).alias("n_classes"),
            F.sum("n_tags").over(family_window).alias("n_tags"),
        )
    )
    tags = (
        links.filter("class_id = lowest")
        .join(classes, "class_id")
        .drop("class_id", "lowest")
    )
    return union_as_nodes(classes, tags)


def random_walk_with_restart(
    links: DataFrame,
    targets: Sequence[int],
    n_steps: int = 20,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Return (target, kind, node, mass) after a weighted random walk that restarts at the target.

    Over the `n_steps`, probability mass alternates between classes and tags, so the class masses
    at step t + 2 depend only on those at step t. Only class masses are tracked, for even and odd
    steps, and tag masses are derived once at the end. This halves the passes over the links,
    which stay partitioned by tag and are never reshuffled.
    """
    damping = 1 - restart_prob
    links = materialize(links.select("tag", "class_id", "n_both"))
    is_target = (col("class_id") == col("target")).cast("double")
    # Initialize the current and previous masses at step 1 if n_steps is odd, otherwise at step 0.
    current_mass, previous_mass = (restart_prob, 1) if n_steps % 2 else (1, 0)
    masses = broadcast_if_small(
        links.groupBy("class_id")
        .agg(F.sum("n_both").alias("weight"))
        .withColumn("target", explode(lit(list(targets)).cast("array<bigint>")))
        .withColumns(
            {"now": current_mass * is_target, "before": previous_mass * is_target}
        )
    )

    def outgoing_mass(mass_col: str) -> Column:
        return col(mass_col) * col("n_both") / col("weight")

    tag_window = Window.partitionBy("tag", "target")
    transition_prob = col("n_both") / F.sum("n_both").over(tag_window)
    inflows = {
        name: F.sum(outgoing_mass(name)).over(tag_window) * transition_prob
        for name in ("now", "before")
    }
    mass_updates = [
        (damping**2 * F.sum(name) + restart_prob * is_target).alias(name)
        for name in inflows
    ]
    n_partitions = max(
        links.rdd.getNumPartitions(), links.sparkSession.sparkContext.defaultParallelism
    )
    with cached(links.repartition(n_partitions, "tag")) as links_by_tag:
        for _ in range(n_steps // 2):
            contributions = links_by_tag.join(masses, "class_id").withColumns(inflows)
            next_masses = contributions.groupBy("target", "class_id", "weight").agg(
                *mass_updates
            )
            old_masses, masses = masses, broadcast_if_small(next_masses)
            release(old_masses)

    tag_masses = (
        links.join(masses, "class_id")
        .groupBy("target", "tag")
        .agg((damping * F.sum(outgoing_mass("before"))).alias("mass"))
    )
    nodes = union_as_nodes(masses.withColumnRenamed("now", "mass"), tag_masses)
    return nodes.filter("mass > 0").select("target", "kind", "node", "mass")


def _unscored_graph(
    tags: DataFrame, scores: DataFrame, targets: Sequence[int], values: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the (photo_id, tag_no) edges of unscored photos and the totals for those tags.

    The totals hold each tag's `n_photos`, scored or not, and its score sums in the `values` columns.
    """
    target_scores = (
        expr(f"max(if(class_id = {target}, score, 0)) AS {name}")
        for target, name in zip(targets, values)
    )
    scored_photos = (
        scores.filter("score IS NOT NULL").groupBy("photo_id").agg(*target_scores)
    )
    photos = tags.select("photo_id").distinct().join(scored_photos, "photo_id", "left")
    photo_tags = materialize(join_distinct_tags(tags, photos))
    is_unscored = isnull(values[0])
    tag_totals = materialize(
        photo_tags.groupBy("tag")
        .agg(
            count("*").alias("n_photos"),
            bool_or(is_unscored).alias("is_needed"),
            *(expr(f"sum(coalesce({name}, 0)) AS {name}") for name in values),
        )
        .filter("is_needed")
        .withColumn("tag_no", monotonically_increasing_id())
    )
    edges = materialize(
        photo_tags.filter(is_unscored)
        .join(tag_totals, "tag")
        .select("photo_id", "tag_no")
    )
    return edges, tag_totals.select("tag_no", "n_photos", *values)


def propagate_scores(
    tags: DataFrame, scores: DataFrame, targets: Sequence[int], n_steps: int = 10
) -> DataFrame:
    """Return (target, photo_id, n_tags, estimate) for tagged photos that have no scores.

    Each step sets every tag to the mean of its photos, then every unscored photo to the mean of
    its tags. Scored photos never change, so they are summed per tag once and the iterations use
    only the edges of unscored photos. All targets are propagated in the same pass.
    """
    if n_steps < 1:
        raise ValueError("n_steps must be at least 1")
    value_cols = [f"value_{i}" for i in range(len(targets))]
    edges, tag_totals = _unscored_graph(tags, scores, targets, value_cols)
    join_to_photos = make_salted_edge_join(edges, "tag_no", "photo_id", EDGES_PER_SLICE)
    join_to_tags = make_salted_edge_join(edges, "photo_id", "tag_no", EDGES_PER_SLICE)
    tag_means = [expr(f"sum({name}) / max(n_photos) AS {name}") for name in value_cols]
    photo_means = [
        count("*").alias("n_tags"),
        *(avg(name).alias(name) for name in value_cols),
    ]
    contributions, checkpoints = tag_totals, []
    for step in range(1, n_steps + 1):
        tag_values = contributions.groupBy("tag_no").agg(*tag_means)
        estimates = join_to_photos(tag_values).groupBy("photo_id").agg(*photo_means)
        if step % STEPS_PER_CHECKPOINT == 0:
            estimates = materialize(estimates)
            release(*checkpoints)
            checkpoints = [estimates]
        messages = join_to_tags(estimates).select("tag_no", *value_cols)
        contributions = tag_totals.unionByName(messages, allowMissingColumns=True)
    target_cols = [
        col(name).alias(str(target)) for target, name in zip(targets, value_cols)
    ]
    unpivoted = estimates.unpivot(
        ["photo_id", "n_tags"], target_cols, "target", "estimate"
    )
    return unpivoted.selectExpr(
        "bigint(target) AS target", "photo_id", "n_tags", "estimate"
    )
