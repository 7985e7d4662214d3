"""Book identity groups: connected components of co-occurring identifiers.

Identifiers of one catalog volume, and the ISBN-10 and ISBN-13 of one review
record, denote the same book.  Linking them gives a graph whose connected
components are identity groups, labelled by their smallest identifier.

Components are found with the alternating Large-Star / Small-Star algorithm
(Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected
Components in MapReduce and Beyond", 2014), which turns every component into
a star around its smallest node in O(log^2 n) rounds.  With m(v) the
smallest of v and its neighbours:

* Large-Star links every neighbour larger than v to m(v);
* Small-Star links v and every neighbour smaller than v to m(v).

Each step is one aggregation (m per node, partial, so a hub with many
neighbours is reduced on the map side) and one join, all in Spark SQL.  The
edges of each step are written as a Parquet table in the shared folder and
read back: the plan stays small, a lost executor recomputes one step only,
and size estimates restart from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasescope.session import fresh_dir


def identifier_edges(volume_ids: DataFrame, record_ids: DataFrame) -> DataFrame:
    """Undirected edges from groups of identifiers.

    ``volume_ids`` and ``record_ids`` have a column ``ids`` (array of
    identifier texts of one volume or record).  Each group is linked as a
    star around its smallest member, which keeps the edge count linear in
    the group size (no all-pairs)."""
    groups = volume_ids.select("ids").unionByName(record_ids.select("ids"))
    clean = groups.select(F.array_distinct(F.filter("ids", lambda x: x.isNotNull() & (x != ""))).alias("ids"))
    centred = clean.where(F.size("ids") > 0).select(F.array_min("ids").alias("hub"), "ids")
    return centred.select(F.col("hub").alias("src"), F.explode("ids").alias("dst"))


def _symmetric(pairs: DataFrame) -> DataFrame:
    """Both orientations of undirected edges, without self-loops or repeats."""
    return (pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    m = edges.groupBy("src").agg(F.min("dst").alias("nbr_min")) \
        .select("src", F.least("src", "nbr_min").alias("m"))
    larger = edges.where(F.col("dst") > F.col("src")).join(m, "src")
    return _symmetric(larger.select(F.col("dst").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    m = edges.groupBy("src").agg(F.min("dst").alias("nbr_min")) \
        .select("src", F.least("src", "nbr_min").alias("m"))
    smaller = edges.where(F.col("dst") < F.col("src")).join(m, "src").select(F.col("dst").alias("a"), "m")
    itself = m.select(F.col("src").alias("a"), "m")
    return _symmetric(smaller.unionByName(itself).select("a", F.col("m").alias("b")))


def _only_stars(edges: DataFrame) -> bool:
    """Whether every component is a star around its smallest node: no node with a smaller neighbour has another one."""
    nodes = edges.groupBy("src").agg(F.min("dst").alias("nbr_min"), F.count(F.lit(1)).alias("degree"))
    return nodes.where("nbr_min < src AND degree > 1").count() == 0


def component_labels(spark, edges: DataFrame) -> DataFrame:
    """identifier, group_id (smallest node of its component).

    ``edges`` has columns src and dst; a self-loop names a node alone.
    Runs until only stars are left; it never returns partial groups."""
    work = fresh_dir(spark, "identity-groups")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    nodes = written(edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
                    .distinct(), "nodes")
    current = written(_symmetric(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))), "edges-0000")
    rounds = 0
    while not _only_stars(current):
        rounds += 1
        large = written(_large_star(current), f"edges-{rounds:04d}-large")
        current = written(_small_star(large), f"edges-{rounds:04d}-small")
    # In a star every node's smallest neighbour is the centre; a centre and a
    # node without edges are their own label.
    centres = current.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("nbr_min"))
    return (nodes.join(centres, "node", "left")
            .select(F.col("node").alias("identifier"),
                    F.least(F.col("node"), F.coalesce("nbr_min", "node")).alias("group_id")))


def connected_components(spark, edges: DataFrame) -> DataFrame:
    """The labels of ``component_labels`` with the size of each group."""
    labels = component_labels(spark, edges)
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "group_id").select("identifier", "group_id", "size")
