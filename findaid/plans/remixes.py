"""Jobs on the remix graph, whose edges point from each thing to the things it was derived from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.operators import graph
from findaid.operators.relational import lookup
from findaid.sources.endpoints import THING_DETAIL
from findaid.sources.responses import (
    select_endpoint_pages,
    read_current_responses,
    records,
)
from findaid.sources.workspace import checkpoint


def remix_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all direct and transitive ancestors of each remix, for attribution."""
    edges = _load_remix_links(spark, data_dir).filter("src != dst")
    derived_nodes = edges.selectExpr("src AS dst", "true AS derived").distinct()
    return lookup(graph.shortest_paths(edges), derived_nodes, ["dst"]).selectExpr(
        "src AS url",
        "dst AS ancestor_url",
        "hops AS generations",
        "derived IS NULL AS is_origin",
    )


def remix_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group things into families by connected component, so search can collapse remixes of the same design."""
    edges = _load_remix_links(spark, data_dir)
    singletons = edges.selectExpr("dst AS node", "dst AS root")
    components = graph.connected_components(edges.filter("src != dst")).unionByName(
        singletons
    )
    families = components.groupBy(F.expr("node AS url")).agg(
        F.expr("min(root) AS family")
    )
    family_sizes = families.groupBy("family").agg(F.expr("count(*) AS family_size"))
    return lookup(families, family_sizes, ["family"]).select(
        "url", "family", "family_size"
    )


def remix_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score each design's influence by running PageRank on the remix graph."""
    scores = graph.pagerank(
        _load_remix_links(spark, data_dir).filter("src != dst"), iterations
    )
    return scores.selectExpr(
        "node AS url", "in_degree AS direct_remixes", "score AS influence"
    )


def _load_remix_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct remix edges, adding a self-loop for each thing to preserve isolated nodes."""
    responses = read_current_responses(
        spark, data_dir, THING_DETAIL.only("public_url", "ancestors")
    )
    things = records(select_endpoint_pages(responses, THING_DETAIL)).filter(
        "public_url IS NOT NULL"
    )
    dst_expr = "explode(array_append(coalesce(ancestors, array()), public_url)) AS dst"
    return checkpoint(things.selectExpr("public_url AS src", dst_expr).distinct())
