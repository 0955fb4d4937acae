"""Graph analytics with zones as nodes and trip routes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmill.functions.wallclock import seconds_between
from tripmill.operators.graph import connected_components, page_rank, shortest_paths
from tripmill.operators.quantiles import quantile, ranked_histogram, value_at
from tripmill.schemas import ROUTE_KEY
from tripmill.session import materialize


def route_matrix(facts: DataFrame) -> DataFrame:
    """Compute trips each way, revenue, mean distance and exact duration percentiles per route."""
    histogram = ranked_histogram(
        facts,
        ROUTE_KEY,
        "trip_duration_min",
        expr("sum(total_amount) AS revenue"),
        expr("sum(trip_distance_miles) AS miles"),
        expr("count(trip_distance_miles) AS nb_measured"),
    )
    routes = histogram.groupBy(*ROUTE_KEY, "group_size").agg(
        expr("sum(revenue) AS total_revenue"),
        expr("try_divide(sum(miles), sum(nb_measured)) AS avg_distance_miles"),
        quantile("trip_duration_min", 0.5).alias("median_duration_min"),
        quantile("trip_duration_min", 0.9).alias("p90_duration_min"),
    )
    key_cols = ", ".join(ROUTE_KEY)
    pair_total = (
        f"sum(group_size) OVER (PARTITION BY least({key_cols}), greatest({key_cols}))"
    )
    return routes.selectExpr(
        *ROUTE_KEY,
        "group_size AS nb_trips",
        f"{pair_total} - if(pickup_zone_key = dropoff_zone_key, 0, group_size) AS nb_return_trips",
        f"* EXCEPT ({key_cols}, group_size)",
    )


def _route_edges(facts: DataFrame) -> DataFrame:
    """Build route edges weighted by trip count, materialized for reuse across iterations."""
    return materialize(
        facts.groupBy(*ROUTE_KEY).count().toDF("source", "target", "weight")
    )


def zone_flow_rank(facts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank: its stationary probability in a random walk along trips."""
    edges = _route_edges(facts)
    volumes = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (zone_key, leaving, arriving)"
        )
        .groupBy("zone_key")
        .agg(
            expr("sum(leaving) AS nb_departures"), expr("sum(arriving) AS nb_arrivals")
        )
    )
    return volumes.join(
        page_rank(edges, damping).toDF("zone_key", "flow_score"), "zone_key"
    )


def zone_travel_times(facts: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute all-pairs shortest travel times between zones, in seconds, over observed routes.

    Each route with at least `min_trips` trips is an edge whose cost is the lower median duration.
    """
    trips = facts.filter("pickup_zone_key != dropoff_zone_key").withColumn(
        "seconds", seconds_between("pickup_at", "dropoff_at")
    )
    edges = materialize(
        ranked_histogram(trips, ROUTE_KEY, "seconds")
        .filter(f"group_size >= {min_trips}")
        .groupBy(*ROUTE_KEY)
        .agg(value_at("seconds", "ceil(group_size / 2)"))
        .toDF("source", "target", "cost")
    )
    join_keys = ["from_zone_key", "to_zone_key"]
    path_costs = shortest_paths(edges).toDF(*join_keys, "best_seconds")
    return path_costs.join(edges.toDF(*join_keys, "direct_seconds"), join_keys, "left")


def zone_service_areas(facts: DataFrame) -> DataFrame:
    """Cluster zones into connected components by linking each to its highest-affinity neighbour.

    Affinity is the squared two-way trip count divided by the neighbour's total trips, so that hubs
    do not dominate on volume alone. Each area is identified by its smallest zone key.
    """
    undirected_edges = (
        _route_edges(facts)
        .filter("source != target")
        .selectExpr(
            "stack(2, source, target, target, source) AS (zone_key, other)", "weight"
        )
        .groupBy("zone_key", "other")
        .agg(expr("sum(weight) AS traffic"))
    )
    weighted_degrees = undirected_edges.groupBy("other").agg(
        expr("sum(traffic) AS other_trips")
    )
    affinity_order = "struct(-double(traffic) * traffic / other_trips, other)"
    partners = materialize(
        undirected_edges.join(weighted_degrees, "other")
        .groupBy("zone_key")
        .agg(
            expr("sum(traffic) AS nb_trips"),
            expr(f"min_by(other, {affinity_order}) AS partner_zone_key"),
        )
    )
    components = connected_components(
        partners.selectExpr("zone_key AS a", "partner_zone_key AS b")
    )
    areas = components.groupBy("component").agg(
        expr("min(node) AS area_key"), expr("count(*) AS area_size")
    )
    zone_areas = components.join(areas, "component").withColumnRenamed(
        "node", "zone_key"
    )
    return partners.join(zone_areas.drop("component"), "zone_key")
