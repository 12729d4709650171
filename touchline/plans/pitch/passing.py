"""Pass networks: one directed graph per match and team, with key passers as nodes.

Most passes have no recorded receiver, so the receiver is inferred as the key passer whose mean position
is nearest to the pass end location.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.events import with_pass_details
from touchline.functions.numbers import TOLERANCE
from touchline.functions.parsing import prevent_filter_pushdown
from touchline.functions.pitch import with_clean_location
from touchline.functions.text import last_word
from touchline.operators.graphs import betweenness
from touchline.registry import entry_point
from touchline.sources.storage import materialize
from touchline.sources.tables import read_events

NETWORK_KEYS = ["match_id", "team_id"]
NODE_KEYS = [*NETWORK_KEYS, "player_id"]

LAST_PERIOD = 2
MIN_NODE_PASSES = 10
MIN_LINK_PASSES = 3
MAX_RECEIVER_DISTANCE = 15
LONG_PASS_DISTANCE = 30

# A quantized distance below MAX_RECEIVER_DISTANCE needs 34 bits of a bigint, leaving 29 for the tiebreaker.
_NAME_RANK_BITS = 29


def get_network_passes(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return normal-time passes with a passer and start and end locations, including incomplete passes."""
    passes = events.filter(
        f"event_type_name = 'Pass' AND match_period <= {LAST_PERIOD} AND player_id IS NOT NULL "
        "AND location_x IS NOT NULL AND NOT isnan(location_x)"
    )
    return (
        with_pass_details(with_clean_location(passes))
        .withColumn("end_x", prevent_filter_pushdown("end_x"))
        .filter("end_x IS NOT NULL")
        .select(
            *NODE_KEYS,
            "player_name",
            "location_x",
            "location_y",
            "end_x",
            "end_y",
            "recipient_id",
            *extra_cols,
        )
    )


def build_network_nodes(
    passes: DataFrame, min_passes: int = MIN_NODE_PASSES
) -> DataFrame:
    """Build a node (mean position, label and marker size) for each player with at least ``min_passes`` passes."""
    return (
        passes.groupBy(*NODE_KEYS)
        .agg(
            F.expr("max(player_name) AS player_name"),
            last_word(F.max("player_name")).alias("label"),
            F.expr("avg(location_x) AS mean_x"),
            F.expr("avg(location_y) AS mean_y"),
            F.expr("count(*) AS n_passes"),
            F.expr("3 * count(*) AS marker_size"),
        )
        .filter(F.col("n_passes") >= min_passes)
    )


def with_receivers(passes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``receiver_id``: the node nearest to the pass end location, excluding the passer; null if none is in range.

    Each node is replicated across its 3x3 grid neighbourhood, so a pass joins only to nearby teammates.
    Ties are broken by player name, then id, both ascending. ``passes`` must have a unique ``pass_no``.
    """
    name_window = Window.partitionBy(*NETWORK_KEYS).orderBy(
        F.asc_nulls_last("player_name"), "player_id"
    )
    candidates = (
        nodes.dropna(subset=["mean_x", "mean_y"])
        .withColumn("name_rank", F.row_number().over(name_window))
        .selectExpr("*", "explode(array(-1, 0, 1)) AS step_x")
        .selectExpr("*", "explode(array(-1, 0, 1)) AS step_y")
        .select(
            _grid_cell_key("mean_x", "mean_y", "step_x", "step_y").alias("nearby_cell"),
            F.col("player_id").alias("receiver_id"),
            "name_rank",
            "mean_x",
            "mean_y",
        )
    )
    # Quantize distances to units of TOLERANCE so floating-point error in the means does not break ties.
    quantized_distance = F.expr(
        f"floor(sqrt(pow(mean_x - end_x, 2) + pow(mean_y - end_y, 2)) / {TOLERANCE} + 0.5)"
    )
    join_condition = F.expr("end_cell = nearby_cell AND receiver_id != player_id") & (
        quantized_distance < round(MAX_RECEIVER_DISTANCE / TOLERANCE)
    )
    # Pack distance and name rank into one bigint so Spark can aggregate the join output without a sort.
    nearest_receiver = F.min_by(
        "receiver_id",
        F.shiftleft(quantized_distance, _NAME_RANK_BITS) + F.col("name_rank"),
    )
    return (
        passes.withColumn("end_cell", _grid_cell_key("end_x", "end_y"))
        .join(candidates, join_condition, "left")
        .groupBy("end_cell", *passes.columns)
        .agg(nearest_receiver.alias("receiver_id"))
        .drop("end_cell")
    )


def _grid_cell_key(x: str, y: str, offset_x: str = "0", offset_y: str = "0") -> Column:
    """Build a join key from the network keys and a point's offset grid cell (``MAX_RECEIVER_DISTANCE`` wide)."""
    return F.struct(
        *NETWORK_KEYS,
        F.expr(f"try_add(floor({x} / {MAX_RECEIVER_DISTANCE}), {offset_x}) AS x"),
        F.expr(f"try_add(floor({y} / {MAX_RECEIVER_DISTANCE}), {offset_y}) AS y"),
    )


@dataclass(frozen=True)
class PassNetworks:
    """Passes and nodes of all networks, materialized once because every metric reuses them."""

    passes: DataFrame
    nodes: DataFrame

    @classmethod
    def of(
        cls,
        events: DataFrame,
        store_nodes: Callable[[DataFrame], DataFrame] = materialize,
    ) -> PassNetworks:
        passes = materialize(
            get_network_passes(events).withColumn(
                "pass_no", F.monotonically_increasing_id()
            )
        )
        return cls(passes, store_nodes(build_network_nodes(passes)))

    def links(self) -> DataFrame:
        """Return the directed edges between nodes, with pass counts and line widths for plotting."""
        return (
            with_receivers(
                self.passes.select("pass_no", *NODE_KEYS, "end_x", "end_y"), self.nodes
            )
            .groupBy(*NODE_KEYS, "receiver_id")
            .agg(F.count("receiver_id").alias("n_passes"))
            .filter(F.col("n_passes") >= MIN_LINK_PASSES)
            .join(self.nodes, NODE_KEYS, "left_semi")
            .selectExpr(
                *NETWORK_KEYS,
                "player_id AS passer_id",
                "receiver_id",
                "n_passes",
                "n_passes / 2 AS line_width",
            )
        )


def compute_node_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each node's in/out degree and in/out strength (degree weighted by pass count)."""
    endpoints = edges.unpivot(
        [*NETWORK_KEYS, "n_passes"], ["passer_id", "receiver_id"], "role", "player_id"
    )
    return (
        endpoints.unionByName(nodes.select(*NODE_KEYS), allowMissingColumns=True)
        .groupBy(*NODE_KEYS)
        .agg(
            F.expr("count_if(role = 'passer_id') AS out_degree"),
            F.expr("count_if(role = 'receiver_id') AS in_degree"),
            F.expr("sum(IF(role = 'passer_id', n_passes, 0)) AS out_strength"),
            F.expr("sum(IF(role = 'receiver_id', n_passes, 0)) AS in_strength"),
        )
    )


@entry_point
def pass_network_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key passers and their mean positions per match and team.

    A key passer is a player who attempted at least ten passes in normal time.
    """
    return build_network_nodes(get_network_passes(read_events(spark, data_dir)))


@entry_point
def pass_network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pass network edges per match and team, using inferred receivers.

    An edge requires at least three passes from one key passer to another. Edges are directed, so each
    direction is counted separately.
    """
    return PassNetworks.of(read_events(spark, data_dir)).links()


@entry_point
def pass_network_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in/out degree and in/out strength of each key passer.

    Degree counts edges and strength sums their pass counts. Both are zero for isolated nodes.
    """
    networks = PassNetworks.of(read_events(spark, data_dir))
    return compute_node_degrees(networks.nodes, networks.links())


@entry_point
def pass_network_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the betweenness centrality of each key passer and flag each network's hubs.

    Shortest paths are unweighted, so pass counts are ignored. All passers tied for the highest positive
    score are hubs.
    """
    networks = PassNetworks.of(read_events(spark, data_dir))
    edges = networks.links().withColumnsRenamed(
        {"passer_id": "source", "receiver_id": "target"}
    )
    scores = betweenness(edges, NETWORK_KEYS).withColumnRenamed("node", "player_id")
    return (
        networks.nodes.join(scores, NODE_KEYS, "left")
        .selectExpr(*NODE_KEYS, "zeroifnull(betweenness) AS betweenness")
        .withColumn(
            "greatest", F.max("betweenness").over(Window.partitionBy(*NETWORK_KEYS))
        )
        .selectExpr(
            *NODE_KEYS,
            "betweenness",
            f"betweenness > 0 AND greatest - betweenness <= {TOLERANCE} AS is_hub",
        )
    )


@entry_point
def pass_receiver_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate inferred receivers against recorded recipients, separately for short and long passes.

    Precision is computed over labelled passes with an inferred receiver, and recall over all labelled passes.
    The labels are not used for inference.
    """
    networks = PassNetworks.of(read_events(spark, data_dir))
    labelled_passes = networks.passes.dropna(
        subset=["recipient_id", "location_y", "end_y"]
    )
    is_long = f"hypot(end_x - location_x, end_y - location_y) > {LONG_PASS_DISTANCE} + {TOLERANCE}"
    return (
        with_receivers(
            labelled_passes.join(networks.nodes, NODE_KEYS, "left_semi"), networks.nodes
        )
        .groupBy(F.expr(f"IF({is_long}, 'long', 'short') AS length_class"))
        .agg(
            F.expr("count(*) AS n_labelled"),
            F.expr("count(receiver_id) AS n_assigned"),
            F.expr("count_if(receiver_id = recipient_id) AS n_correct"),
        )
        .selectExpr(
            "*",
            "try_divide(n_correct, n_assigned) AS precision_score",
            "n_correct / n_labelled AS recall_score",
            "2 * n_correct / (n_assigned + n_labelled) AS f1_score",
        )
    )
