"""Seeded partitioning jobs over the adjacency graph, and the graph steps they are made of.

Edges run from ``vertex_id`` to each element of ``adjacent``; lines of one vertex are merged.
Seeds are the distinct vertices of the first ``k`` lines (by line number) of each input file:
ten for breadth-first search, five for the label-propagation jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshwork.operators import graph as gr
from meshwork.operators import partition as pt
from meshwork.operators.edgestore import EdgeStore, build_edge_store
from meshwork.operators.matrix import partial_products, products_per_index, sum_cells
from meshwork.operators.reach import pairs_by_hops
from meshwork.operators.storage import materialize
from meshwork.runtime import fresh_dir
from meshwork.sources import sinks, tables
from meshwork.sources.lines import parse_adjacency_lines, read_text_lines, valid_rows
from meshwork.sources.snapshots import RoundSnapshots

BFS_SEEDS_PER_FILE = 10
BFS_ROUNDS = 8
SPREAD_SEEDS_PER_FILE = 5
PREGEL_ROUNDS = 5
PRUNING_ROUNDS = 6


def _adjacency(spark: SparkSession, root: str) -> DataFrame:
    return tables.adjacency_lists(spark, root).select(
        "line_id", "file_id", "line_no", "vertex_id", "adjacent"
    )


def _edges_once(spark: SparkSession, adj: DataFrame, path: str) -> EdgeStore:
    """Distinct (src, dst) edges stored once under ``path`` (reused when already committed)."""
    return build_edge_store(spark, pt.distinct_edges(gr.graph_edges_of(adj)), path)


def _seeds(adj: DataFrame, k: int) -> DataFrame:
    return gr.select_seeds(adj, k, group="file_id", order_by=("line_no", "line_id"))


# ----------------------------------------------------------------------------------------------
# SQL statements of the same results (independent checks)
# ----------------------------------------------------------------------------------------------


def _graph_sql(k: int) -> str:
    return f"""
WITH RECURSIVE
e AS (SELECT DISTINCT vertex_id AS src, unnest(adjacent) AS dst FROM adjacency_lists),
lines AS (SELECT DISTINCT vertex_id AS id FROM adjacency_lists),
verts AS (SELECT vertex_id AS id FROM adjacency_lists
          UNION SELECT unnest(adjacent) FROM adjacency_lists),
seeds AS (SELECT DISTINCT vertex_id AS id FROM (
            SELECT vertex_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no, line_id) AS rn
            FROM adjacency_lists) WHERE rn <= {k}),"""


def _walk_sql(max_depth: int | None) -> str:
    bound = "" if max_depth is None else f" AND w.depth < {max_depth}"
    return f"""
walk(seed, id, depth) USING KEY (seed, id) AS (
  SELECT id, id, 0 FROM seeds
  UNION
  SELECT w.seed, e.dst, w.depth + 1 FROM walk w JOIN e ON e.src = w.id
  WHERE NOT EXISTS (SELECT 1 FROM recurring.walk r WHERE r.seed = w.seed AND r.id = e.dst){bound}
),
nearest AS (SELECT id, min(depth) AS depth FROM walk GROUP BY id),
lab AS (SELECT w.id, max(w.seed) AS cluster, n.depth FROM walk w
        JOIN nearest n ON w.id = n.id AND w.depth = n.depth GROUP BY w.id, n.depth)"""


BFS_PARTITION_SQL = (
    _graph_sql(BFS_SEEDS_PER_FILE)
    + _walk_sql(BFS_ROUNDS)
    + """
SELECT coalesce(l.id, lab.id) AS id, coalesce(lab.cluster, -1) AS cluster,
       CAST(lab.depth AS INTEGER) AS depth
FROM lines l FULL JOIN lab ON l.id = lab.id"""
)

_FIRST_HOP_SQL = (
    _graph_sql(BFS_SEEDS_PER_FILE)
    + _walk_sql(1)
    + """,
state AS (SELECT coalesce(l.id, lab.id) AS id, coalesce(lab.cluster, -1) AS cluster, lab.depth
          FROM lines l FULL JOIN lab ON l.id = lab.id),
sent AS (SELECT unnest(a.adjacent) AS id, s.cluster, s.depth + 1 AS depth
         FROM adjacency_lists a JOIN state s ON s.id = a.vertex_id WHERE s.cluster <> -1),
merged AS (SELECT id, max(cluster) AS cluster, depth FROM sent
           WHERE (id, depth) IN (SELECT (id, min(depth)) FROM sent GROUP BY id) GROUP BY id, depth),
adopted AS (SELECT coalesce(s.id, m.id) AS id, s.id IS NOT NULL AS known, m.id IS NOT NULL AS offered,
                   CASE WHEN s.cluster <> -1 THEN s.cluster ELSE coalesce(m.cluster, -1) END AS cluster,
                   CASE WHEN s.cluster <> -1 THEN s.depth ELSE m.depth END AS depth
            FROM state s FULL JOIN merged m ON m.id = s.id)"""
)
SEND_LABELS_SQL = _FIRST_HOP_SQL + "\nSELECT id, cluster, depth FROM sent"
MERGE_NEAREST_LABEL_SQL = _FIRST_HOP_SQL + "\nSELECT id, cluster, depth FROM merged"
ADOPT_LABELS_SQL = _FIRST_HOP_SQL + """
SELECT 'inner' AS mode, id, cluster, depth FROM adopted WHERE known AND offered
UNION ALL SELECT 'left', id, cluster, depth FROM adopted WHERE known
UNION ALL SELECT 'full', id, cluster, depth FROM adopted
"""

INBOUND_WALK_COUNTS_SQL = """
WITH e AS (SELECT vertex_id AS src, unnest(adjacent) AS dst FROM adjacency_lists),
w0 AS (SELECT vertex_id AS id, 1 AS n FROM adjacency_lists UNION SELECT dst, 1 FROM e)""" + "".join(
    f""",
w{r} AS (SELECT id, 1 + coalesce(got, 0) AS n FROM w0 LEFT JOIN
        (SELECT e.dst AS id, sum(w.n) AS got FROM e JOIN w{r - 1} w ON w.id = e.src GROUP BY e.dst)
        USING (id))"""
    for r in (1, 2, 3)
) + "\nSELECT id, CAST(n AS BIGINT) AS n_walks FROM w3"

BFS_CLUSTER_SIZES_SQL = (
    f"SELECT cluster, count(*) AS size FROM ({BFS_PARTITION_SQL}) GROUP BY cluster"
)
BFS_DEPTH_HISTOGRAM_SQL = (
    f"SELECT depth, count(*) AS n_vertices FROM ({BFS_PARTITION_SQL}) GROUP BY depth"
)
BFS_PARTITION_RESUME_SQL = BFS_PARTITION_SQL


def _spread_sql(max_depth: int | None) -> str:
    return (
        _graph_sql(SPREAD_SEEDS_PER_FILE)
        + _walk_sql(max_depth)
        + """
SELECT v.id, coalesce(lab.cluster, -1) AS cluster FROM verts v LEFT JOIN lab ON v.id = lab.id"""
    )


PREGEL_PARTITION_SQL = _spread_sql(PREGEL_ROUNDS)
PREGEL_CLUSTER_SIZES_SQL = (
    f"SELECT cluster, count(*) AS size FROM ({PREGEL_PARTITION_SQL}) GROUP BY cluster"
)
SEED_PARTITION_UNTIL_STABLE_SQL = _spread_sql(None)
PROPAGATE_LABELS_SQL = PREGEL_PARTITION_SQL

PARTITION_CUT_EDGES_SQL = f"""
WITH lab AS ({PREGEL_PARTITION_SQL}),
e AS (SELECT vertex_id AS src, unnest(adjacent) AS dst FROM adjacency_lists)
SELECT a.cluster AS src_cluster, b.cluster AS dst_cluster, count(*) AS n_edges
FROM e JOIN lab a ON a.id = e.src JOIN lab b ON b.id = e.dst
GROUP BY a.cluster, b.cluster
"""


def _pruning_sql(rounds: int) -> str:
    sql = _graph_sql(SPREAD_SEEDS_PER_FILE) + """
s0 AS (SELECT l.id, CASE WHEN s.id IS NOT NULL THEN l.id ELSE -1 END AS cluster
       FROM lines l LEFT JOIN seeds s ON s.id = l.id)"""
    for r in range(1, rounds + 1):
        sql += f""",
m{r} AS (SELECT e.dst AS id, max(s.cluster) AS mc FROM s{r - 1} s JOIN e ON e.src = s.id
        GROUP BY e.dst),
s{r} AS (SELECT s.id, CASE WHEN s.cluster <> -1 THEN s.cluster ELSE m.mc END AS cluster
        FROM s{r - 1} s JOIN m{r} m ON m.id = s.id)"""
    return sql


PRUNING_PARTITION_SQL = _pruning_sql(PRUNING_ROUNDS) + f"\nSELECT id, cluster FROM s{PRUNING_ROUNDS}"
PRUNING_CLUSTER_SIZES_SQL = (
    f"SELECT cluster, count(*) AS size FROM ({PRUNING_PARTITION_SQL}) GROUP BY cluster"
)
PRUNING_ROUND_STATS_SQL = _pruning_sql(PRUNING_ROUNDS) + "\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({r} AS INTEGER) AS round, count(*) AS n_survivors, "
    f"count(*) FILTER (WHERE cluster <> -1) AS n_labelled FROM s{r}"
    for r in range(PRUNING_ROUNDS + 1)
)

SELECT_SEEDS_SQL = f"""
SELECT DISTINCT file_id, vertex_id AS id FROM (
  SELECT file_id, vertex_id,
         row_number() OVER (PARTITION BY file_id ORDER BY line_no, line_id) AS rn
  FROM adjacency_lists) WHERE rn <= {SPREAD_SEEDS_PER_FILE}
"""

INITIAL_LABELS_SQL = _graph_sql(SPREAD_SEEDS_PER_FILE).replace("WITH RECURSIVE", "WITH").rstrip(",") + """
SELECT v.id, CASE WHEN s.id IS NOT NULL THEN v.id ELSE -1 END AS cluster
FROM verts v LEFT JOIN seeds s ON s.id = v.id
"""

ADJACENCY_TO_EDGE_LIST_SQL = """
SELECT vertex_id AS src, unnest(adjacent) AS dst, line_id FROM adjacency_lists
"""

ADD_SELF_LOOPS_SQL = f"""
{ADJACENCY_TO_EDGE_LIST_SQL}
UNION ALL SELECT vertex_id, vertex_id, line_id FROM adjacency_lists
"""

ADJACENCY_VERTEX_SET_SQL = """
SELECT id, sum(n_lines) > 0 AS has_line, sum(n_lines) AS n_lines,
       sum(out_edges) AS out_edges, sum(in_edges) AS in_edges
FROM (SELECT vertex_id AS id, 1 AS n_lines, len(adjacent) AS out_edges, 0 AS in_edges
      FROM adjacency_lists
      UNION ALL
      SELECT unnest(adjacent), 0, 0, 1 FROM adjacency_lists)
GROUP BY id
"""


# ----------------------------------------------------------------------------------------------
# Graph steps over the stored adjacency table
# ----------------------------------------------------------------------------------------------


def adjacency_to_edge_list(spark: SparkSession, root: str) -> DataFrame:
    """(src, dst, line_id): one edge per neighbour entry."""
    return gr.adjacency_to_edges(_adjacency(spark, root), keep=("line_id",))


def add_self_loops(spark: SparkSession, root: str) -> DataFrame:
    """(src, dst, line_id): the edge list with one loop added per line."""
    adj = _adjacency(spark, root)
    return gr.add_self_loops(adj, gr.adjacency_to_edges(adj, keep=("line_id",)))


def adjacency_vertex_set(spark: SparkSession, root: str) -> DataFrame:
    """(id, has_line, n_lines, out_edges, in_edges) for every vertex."""
    return gr.adjacency_vertex_set(_adjacency(spark, root))


def select_seeds(spark: SparkSession, root: str, k: int = SPREAD_SEEDS_PER_FILE) -> DataFrame:
    """(file_id, id): vertices of the first ``k`` lines of each file."""
    return _seeds(_adjacency(spark, root), k)


def initial_labels(spark: SparkSession, root: str) -> DataFrame:
    """(id, cluster): seeds carry their own id, every other vertex -1."""
    adj = _adjacency(spark, root)
    return gr.initial_labels(gr.all_vertices(adj), _seeds(adj, SPREAD_SEEDS_PER_FILE))


# ----------------------------------------------------------------------------------------------
# Breadth-first partition
# ----------------------------------------------------------------------------------------------


def bfs_from_adjacency(
    spark: SparkSession,
    adj: DataFrame,
    seeds: DataFrame,
    work_root: str,
    rounds: int = BFS_ROUNDS,
    stop_after: int | None = None,
) -> DataFrame:
    """(id, cluster, depth): nearest seed (largest id on ties) and hop count within ``rounds``.

    Round snapshots go under ``work_root/state``; a run over an existing ``work_root`` resumes
    after its latest complete snapshot.
    """
    edges = _edges_once(spark, adj, f"{work_root}/edges")
    snapshots = RoundSnapshots(spark, f"{work_root}/state")
    frontier = pt.grow_from_seeds(spark, edges, seeds, rounds, snapshots, stop_after)
    return pt.bfs_assignment(gr.line_vertices(adj), frontier.reached())


def bfs_partition(spark: SparkSession, root: str) -> DataFrame:
    """(id, cluster, depth): multi-source BFS, ten seeds per file, eight rounds."""
    adj = _adjacency(spark, root)
    return bfs_from_adjacency(
        spark, adj, _seeds(adj, BFS_SEEDS_PER_FILE), fresh_dir(spark, "bfs")
    )


def bfs_cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """(cluster, size) of the BFS partition, -1 included."""
    return gr.cluster_sizes(bfs_partition(spark, root))


def bfs_depth_histogram(spark: SparkSession, root: str) -> DataFrame:
    """(depth, n_vertices): how far vertices lie from the nearest seed (NULL = unreached)."""
    return bfs_partition(spark, root).groupBy("depth").agg(F.count(F.lit(1)).alias("n_vertices"))


def _first_hop(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The adjacency lines and the breadth-first labels after one round."""
    adj = _adjacency(spark, root)
    seeds = _seeds(adj, BFS_SEEDS_PER_FILE)
    return adj, bfs_from_adjacency(spark, adj, seeds, fresh_dir(spark, "bfs"), rounds=1)


def send_labels(spark: SparkSession, root: str) -> DataFrame:
    """(id, cluster, depth): the labels offered in the second round of the breadth-first
    partition, one row per neighbour entry of a labelled vertex."""
    adj, state = _first_hop(spark, root)
    return gr.send_labels(state, adj)


def merge_nearest_label(spark: SparkSession, root: str) -> DataFrame:
    """(id, cluster, depth): the offer from the nearest seed, for every vertex offered a label."""
    return gr.merge_nearest_label(send_labels(spark, root))


def adopt_labels(spark: SparkSession, root: str) -> DataFrame:
    """(mode, id, cluster, depth): the labels after the offers are taken, under each rule for
    which vertices remain: those offered a label, all known ones, or also newly named ones."""
    adj, state = _first_hop(spark, root)
    merged = materialize(
        gr.merge_nearest_label(gr.send_labels(state, adj)), fresh_dir(spark, "merged-labels")
    )
    modes = [
        gr.adopt_labels(state, merged, how).select(F.lit(how).alias("mode"), "id", "cluster", "depth")
        for how in ("inner", "left", "full")
    ]
    return reduce(DataFrame.unionByName, modes)


def input_fingerprint(adj: DataFrame, seeds: DataFrame) -> str:
    """A value that depends on the graph's lines and the seeds, but not on their order."""
    def digest(df: DataFrame, *columns: str) -> str:
        hashed = F.xxhash64(*columns).cast("decimal(38,0)")
        row = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(hashed), F.lit(0)).cast("string")).first()
        return f"{row[0]}.{row[1]}"

    return f"{digest(adj, 'vertex_id', 'adjacent')}_{digest(seeds.select('id').distinct(), 'id')}"


def resumable_bfs(
    spark: SparkSession,
    adj: DataFrame,
    seeds: DataFrame,
    work_root: str,
    rounds: int = BFS_ROUNDS,
    stop_after: int | None = None,
) -> DataFrame:
    """:func:`bfs_from_adjacency` in a folder that outlives the run.  A rerun resumes from the
    latest complete round; one with another graph or other seeds raises ValueError."""
    RoundSnapshots(spark, f"{work_root}/state").claim(input_fingerprint(adj, seeds))
    return bfs_from_adjacency(spark, adj, seeds, work_root, rounds, stop_after)


def bfs_partition_resume(spark: SparkSession, root: str, stop_round: int = 3) -> DataFrame:
    """The BFS job stopped once round ``stop_round`` is durable, then started again on the same
    snapshots; the restart runs only the remaining rounds."""
    adj = _adjacency(spark, root)
    seeds = _seeds(adj, BFS_SEEDS_PER_FILE)
    work_root = fresh_dir(spark, "bfs-resume")
    resumable_bfs(spark, adj, seeds, work_root, stop_after=stop_round)
    return resumable_bfs(spark, adj, seeds, work_root)


# ----------------------------------------------------------------------------------------------
# Keep-every-vertex label spreading
# ----------------------------------------------------------------------------------------------


def spread_from_adjacency(
    spark: SparkSession, adj: DataFrame, seeds: DataFrame, work_root: str, rounds: int | None
) -> DataFrame:
    """(id, cluster) for every vertex: largest nearest seed within ``rounds`` hops, else -1.
    ``rounds=None`` runs until no label changes."""
    edges = _edges_once(spark, adj, f"{work_root}/edges")
    snapshots = RoundSnapshots(spark, f"{work_root}/state")
    frontier = pt.grow_from_seeds(spark, edges, seeds, rounds, snapshots)
    return pt.keep_every_vertex(gr.all_vertices(adj), frontier.reached())


def pregel_partition(spark: SparkSession, root: str) -> DataFrame:
    """(id, cluster): five seeds per file, five rounds, largest label wins, every vertex kept."""
    adj = _adjacency(spark, root)
    return spread_from_adjacency(
        spark, adj, _seeds(adj, SPREAD_SEEDS_PER_FILE), fresh_dir(spark, "pregel"), PREGEL_ROUNDS
    )


def pregel_cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """(cluster, size) of the keep-every-vertex partition."""
    return gr.cluster_sizes(pregel_partition(spark, root))


PARTITIONED_GRAPH_EXPORT_SQL = f"""
WITH lab AS ({PREGEL_PARTITION_SQL}),
e AS (SELECT s.cluster, u.dst, t.cluster AS dst_cluster
      FROM (SELECT vertex_id, unnest(adjacent) AS dst FROM adjacency_lists) u
      JOIN lab s ON s.id = u.vertex_id JOIN lab t ON t.id = u.dst)
SELECT lab.cluster, count(*) AS n_vertices,
       (SELECT count(*) FROM e WHERE e.cluster = lab.cluster) AS n_edges,
       (SELECT count(DISTINCT dst) FROM e WHERE e.cluster = lab.cluster AND dst_cluster <> e.cluster) AS n_border
FROM lab GROUP BY lab.cluster
"""


def export_clusters(spark: SparkSession, adj: DataFrame, labels: DataFrame, path: str) -> DataFrame:
    """Write the graph divided by cluster under the new folder ``path`` and return the size of each
    part: (cluster, n_vertices, n_edges, n_border).

    ``labels`` has id and cluster.  ``vertices`` (id), ``edges`` (src, dst, of the cluster's
    vertices) and ``border`` (id and its home cluster: targets outside) are each partitioned by
    cluster, so a job that reads one cluster opens that cluster's files alone.
    """
    labels = materialize(labels.select("id", "cluster"), f"{path}/labels")
    source = labels.select(F.col("id").alias("src"), "cluster")
    target = labels.select(F.col("id").alias("dst"), F.col("cluster").alias("home"))
    edges = materialize(gr.graph_edges_of(adj).join(source, "src").join(target, "dst"), f"{path}/labelled")
    parts = {
        "vertices": labels,
        "edges": edges.select("src", "dst", "cluster"),
        "border": edges.filter("home != cluster").select(F.col("dst").alias("id"), "home", "cluster").distinct(),
    }
    sizes = []
    for name, part in parts.items():
        # A rebalanced write gives a small cluster one file and splits a large one.
        part.hint("rebalance", "cluster").write.partitionBy("cluster").parquet(f"{path}/{name}")
        written = spark.read.schema(part.schema).parquet(f"{path}/{name}")
        sizes.append(written.groupBy("cluster").agg(F.count(F.lit(1)).alias(f"n_{name}")))
    vertices, edges, border = sizes
    return vertices.join(edges, "cluster", "left").join(border, "cluster", "left").na.fill(0, ["n_edges", "n_border"])


def partitioned_graph_export(spark: SparkSession, root: str) -> DataFrame:
    """(cluster, n_vertices, n_edges, n_border) of the graph written cluster by cluster."""
    return export_clusters(
        spark, _adjacency(spark, root), pregel_partition(spark, root), fresh_dir(spark, "clusters")
    )


def seed_partition_until_stable(spark: SparkSession, root: str) -> DataFrame:
    """(id, cluster): keep-every-vertex spreading run until no label changes."""
    adj = _adjacency(spark, root)
    return spread_from_adjacency(
        spark, adj, _seeds(adj, SPREAD_SEEDS_PER_FILE), fresh_dir(spark, "spread"), None
    )


def partition_cut_edges(spark: SparkSession, root: str) -> DataFrame:
    """(src_cluster, dst_cluster, n_edges) over every adjacency edge, repeats included."""
    return cut_edges(_adjacency(spark, root), pregel_partition(spark, root))


def cut_edges(adj: DataFrame, labels: DataFrame) -> DataFrame:
    """(src_cluster, dst_cluster, n_edges) of the adjacency lines under the (id, cluster) labels.

    Lines take their cluster before they are unfolded, and edges are counted per cluster and
    target before targets are looked up, so neither a hub nor a popular target is a hot join key.
    """
    src = labels.select(F.col("id").alias("vertex_id"), F.col("cluster").alias("src_cluster"))
    dst = labels.select(F.col("id").alias("dst"), F.col("cluster").alias("dst_cluster"))
    per_target = (
        adj.join(src, "vertex_id")
        .select("src_cluster", F.explode("adjacent").alias("dst"))
        .groupBy("src_cluster", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_target.join(dst, "dst")
        .groupBy("src_cluster", "dst_cluster")
        .agg(F.sum("n").alias("n_edges"))
    )


def inbound_walk_counts(spark: SparkSession, root: str, max_edges: int = 3) -> DataFrame:
    """(id, n_walks): walks of at most ``max_edges`` edges that end in each vertex, the walk of no
    edge included; parallel edges give different walks."""
    return walk_counts(spark, _adjacency(spark, root), fresh_dir(spark, "walks"), max_edges)


def walk_counts(spark: SparkSession, adj: DataFrame, work_root: str, max_edges: int) -> DataFrame:
    """(id, n_walks) by neighbour aggregation: the initial message 0 sets every vertex to 1, and
    each round sets it to 1 plus the counts at the sources of its in-edges."""
    links = gr.graph_edges_of(adj).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    state = pt.propagate(
        spark,
        gr.all_vertices(adj),
        build_edge_store(spark, links, f"{work_root}/links"),
        initial=F.lit(0).cast("bigint"),
        send=lambda: F.col("value") * F.col("m"),
        merge=F.sum,
        update=lambda value, merged: F.lit(1) + merged,
        rounds=max_edges,
        snapshots=RoundSnapshots(spark, f"{work_root}/state"),
        initial_message=F.lit(0).cast("bigint"),
    )
    return state.select("id", F.col("value").alias("n_walks"))


def propagate_labels(spark: SparkSession, root: str, rounds: int = PREGEL_ROUNDS) -> DataFrame:
    """(id, cluster): the generic neighbour-aggregation operator run with the spreading rules
    (a vertex sends its label when it gets one; max merge; labels other than -1 stay)."""
    adj = _adjacency(spark, root)
    start = gr.initial_labels(gr.all_vertices(adj), _seeds(adj, SPREAD_SEEDS_PER_FILE))
    work_root = fresh_dir(spark, "propagate")
    edges = _edges_once(spark, adj, f"{work_root}/edges")
    send, merge, update = pt.label_spreading_rules()
    state = pt.propagate(
        spark, start, edges, F.col("cluster"), send, merge, update, rounds,
        RoundSnapshots(spark, f"{work_root}/state"), resend=lambda old, new: old != new,
    )
    return state.select("id", F.col("value").alias("cluster"))


def label_propagation_communities(spark: SparkSession, root: str, joint_rounds: int = 10) -> DataFrame:
    """(id, community): seedless label propagation over the undirected adjacency graph, run until
    every vertex carries a label that is among the most common of its neighbours."""
    adj = _adjacency(spark, root)
    work_root = fresh_dir(spark, "communities")
    return pt.label_propagation_communities(
        spark, gr.all_vertices(adj), gr.graph_edges_of(adj), joint_rounds,
        RoundSnapshots(spark, f"{work_root}/state"),
    )


def reachable_pairs(
    spark: SparkSession, adj: DataFrame, work_root: str, max_hops: int, lg_buckets: int = 11
) -> DataFrame:
    """(hops, n_pairs): about how many ordered pairs of vertices lie within each number of hops.

    Every vertex keeps a sketch of the set of vertices that reach it, which has a fixed size
    however large the set, and each hop merges in the sketches of its in-neighbours.  The counts
    have a relative standard error of about ``1 / sqrt(2 ** lg_buckets)``.
    """
    edges = adj.select(F.col("vertex_id").alias("src"), F.explode_outer("adjacent").alias("dst"))
    return pairs_by_hops(spark, edges, work_root, max_hops, lg_buckets)


def reachable_pairs_by_hops(spark: SparkSession, root: str, max_hops: int = 8) -> DataFrame:
    """(hops, n_pairs) of the adjacency graph, within one to eight hops (see :func:`reachable_pairs`)."""
    return reachable_pairs(spark, _adjacency(spark, root), fresh_dir(spark, "reach"), max_hops)


SUGGEST_LINKS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM (SELECT vertex_id AS src, unnest(adjacent) AS dst FROM adjacency_lists)
           WHERE src <> dst),
c AS (SELECT a.src AS id, b.dst AS suggested, count(*) AS n_shared
      FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY 1, 2)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY n_shared DESC, suggested) AS INTEGER) AS rank, suggested, n_shared
FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.src = c.id AND e.dst = c.suggested)
QUALIFY rank <= 10
"""


def suggested_links(edges: DataFrame, most: int = 10, busy: int | None = None) -> DataFrame:
    """(id, rank, suggested, n_shared): for each vertex the ``most`` vertices that it has no edge to
    and most of its out-neighbours have.

    Shared neighbours are counted by squaring the adjacency matrix.  A hub that many vertices point to
    and that points to many would suggest all of the latter to all of the former.  Vertices on more
    than ``busy`` paths of two edges (the number of edges by default) are therefore kept out of the
    square: their share is added to the candidates that other neighbours bring, and further
    candidates come from one ranking for all vertices that point to the same hubs (see
    :func:`_from_hubs`).  Existing edges are counted along, so that dropping them takes no join.
    """
    spark = edges.sparkSession
    workdir = fresh_dir(spark, "suggestions")
    links = materialize(edges.filter("src != dst").select("src", "dst").distinct(), f"{workdir}/links")
    one = F.lit(1).cast("long").alias("v")
    left = links.select(F.col("src").alias("i"), F.col("dst").alias("j"), one)
    limit = links.count() if busy is None else busy
    hubs = materialize(products_per_index(left, left).filter(F.col("cm") * F.col("cn") > limit).select("k"), f"{workdir}/hubs")
    paths = left
    if not hubs.isEmpty():
        paths = left.join(F.broadcast(hubs.withColumnRenamed("k", "j")), "j", "left_anti")
    shared = sum_cells(partial_products(paths, left).filter("i != j").select("i", "j", "v"))
    if paths is not left:
        shared = _from_hubs(links, F.broadcast(hubs), shared, most, workdir)
    known = left.withColumn("v", F.lit(None).cast("long"))
    counted = shared.unionByName(known).groupBy("i", "j").agg(
        F.max("v").alias("n_shared"), F.count(F.when(F.col("v").isNull(), 1)).alias("known")
    )
    best = Window.partitionBy("i").orderBy(F.desc("n_shared"), "j")
    ranked = counted.filter("known = 0").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    return ranked.select(F.col("i").alias("id"), "rank", F.col("j").alias("suggested"), "n_shared")


def _from_hubs(links: DataFrame, hubs: DataFrame, shared: DataFrame, most: int, workdir: str) -> DataFrame:
    """(i, j, v): ``shared``, the shared neighbours that are no hubs, with the hubs added, and
    candidates that only hubs suggest.

    Vertices that point to the same set of hubs get the same candidates from them, in the same order.
    A vertex can only have to pass over itself and its own neighbours, so it needs no more of that order
    than their number and ``most``.  A candidate may come twice; its larger count is the whole one.
    """
    def hubs_at(end: str, other: str, name: str) -> DataFrame:
        touching = links.join(hubs.withColumnRenamed("k", other), other)
        return touching.groupBy(F.col(end).alias(name)).agg(F.sort_array(F.collect_list(other)).alias(f"{name}_hubs"))

    out = materialize(hubs_at("src", "dst", "i"), f"{workdir}/to-hubs")
    into = hubs_at("dst", "src", "j")
    both = F.coalesce(F.size(F.array_intersect("i_hubs", "j_hubs")), F.lit(0))
    whole = shared.join(out, "i", "left").join(into, "j", "left").select("i", "j", (F.col("v") + F.greatest(both, F.lit(0))).alias("v"))

    degrees = links.groupBy(F.col("src").alias("i")).agg(F.count(F.lit(1)).alias("degree"))
    needs = out.join(degrees, "i").select("i", "i_hubs", (F.col("degree") + 1 + most).cast("int").alias("need"))
    sets = needs.groupBy("i_hubs").agg(F.max("need").alias("longest"))
    offers = (
        sets.withColumn("src", F.explode("i_hubs")).join(links, "src")
        .groupBy("i_hubs", F.col("dst").alias("j")).agg(F.count(F.lit(1)).alias("v"), F.first("longest").alias("longest"))
    )
    order = Window.partitionBy("i_hubs").orderBy(F.desc("v"), "j")
    ranking = offers.withColumn("place", F.row_number().over(order)).filter("place <= longest").drop("longest")
    places = needs.select("i", "i_hubs", F.explode(F.sequence(F.lit(1), "need")).alias("place"))
    return whole.unionByName(places.join(ranking, ["i_hubs", "place"]).filter("i != j").select("i", "j", "v"))


def suggest_links(spark: SparkSession, root: str) -> DataFrame:
    """(id, rank, suggested, n_shared): up to ten new neighbours for every vertex."""
    return suggested_links(gr.graph_edges_of(_adjacency(spark, root)))


# ----------------------------------------------------------------------------------------------
# Pruning label propagation
# ----------------------------------------------------------------------------------------------


def pruning_from_adjacency(
    spark: SparkSession, adj: DataFrame, seeds: DataFrame, work_root: str, rounds: int = PRUNING_ROUNDS
) -> RoundSnapshots:
    """Run the pruning propagation; round ``r`` of the result is ``snapshots.read(r)``."""
    edges = _edges_once(spark, adj, f"{work_root}/edges")
    # Large state is stored bucketed like the edges, so a round joins it with the edges and with
    # the merged messages without shuffling it.
    layout = edges.state_layout(spark)
    snapshots = RoundSnapshots(spark, f"{work_root}/state", bucket_by=layout, buckets=edges.buckets)
    pt.pruning_partition(spark, gr.line_vertices(adj), edges, seeds, rounds, snapshots)
    return snapshots


def pruning_partition(spark: SparkSession, root: str) -> DataFrame:
    """(id, cluster) of the vertices surviving six pruning rounds."""
    adj = _adjacency(spark, root)
    snaps = pruning_from_adjacency(
        spark, adj, _seeds(adj, SPREAD_SEEDS_PER_FILE), fresh_dir(spark, "pruning")
    )
    return snaps.read(PRUNING_ROUNDS).select("id", "cluster")


def pruning_cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """(cluster, size) among the survivors of the pruning propagation."""
    return gr.cluster_sizes(pruning_partition(spark, root))


def pruning_round_stats(spark: SparkSession, root: str) -> DataFrame:
    """(round, n_survivors, n_labelled) before round 1 and after each round."""
    adj = _adjacency(spark, root)
    snaps = pruning_from_adjacency(
        spark, adj, _seeds(adj, SPREAD_SEEDS_PER_FILE), fresh_dir(spark, "pruning")
    )
    per_round = [
        snaps.read(r).agg(
            F.lit(r).cast("int").alias("round"),
            F.count(F.lit(1)).alias("n_survivors"),
            F.count(F.when(F.col("cluster") != gr.UNASSIGNED, 1)).alias("n_labelled"),
        )
        for r in range(PRUNING_ROUNDS + 1)
    ]
    return reduce(DataFrame.unionByName, per_round)


# ----------------------------------------------------------------------------------------------
# Jobs over adjacency text files
# ----------------------------------------------------------------------------------------------

SIZE_SCHEMA = T.StructType(
    [T.StructField("cluster", T.LongType()), T.StructField("size", T.LongType())]
)


def adjacency_from_lines(lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Adjacency lines in the stored layout: line_id, file_id (the file name), line_no, vertex_id,
    adjacent.  An invalid line fails the job unless there is a ``quarantine_path`` for it."""
    return valid_rows(parse_adjacency_lines(lines), quarantine_path).select(
        "line_id",
        F.col("file_name").alias("file_id"),
        "line_no",
        F.col("id").alias("vertex_id"),
        "adjacent",
    )


def bfs_partition_job(
    spark: SparkSession,
    graph_path: str,
    snapshot_path: str,
    output_path: str,
    seeds_per_file: int = BFS_SEEDS_PER_FILE,
    rounds: int = BFS_ROUNDS,
    quarantine_path: str | None = None,
) -> DataFrame:
    """BFS partition of adjacency text files: snapshots every round under ``snapshot_path``
    (a rerun resumes from the latest complete one) and writes ``cluster<TAB>size`` lines."""
    adj = adjacency_from_lines(read_text_lines(spark, graph_path), quarantine_path)
    result = resumable_bfs(spark, adj, _seeds(adj, seeds_per_file), snapshot_path, rounds)
    sinks.write_delimited(gr.cluster_sizes(result), output_path, "\t", order_by=["cluster"])
    return result


def pregel_partition_job(
    spark: SparkSession,
    graph_path: str,
    output_path: str,
    rounds: int = PREGEL_ROUNDS,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Keep-every-vertex spreading over adjacency text files; writes ``(cluster,size)`` lines."""
    adj = adjacency_from_lines(read_text_lines(spark, graph_path), quarantine_path)
    result = spread_from_adjacency(
        spark, adj, _seeds(adj, SPREAD_SEEDS_PER_FILE), fresh_dir(spark, "pregel"), rounds
    )
    sizes = gr.cluster_sizes(result)
    lines = sizes.select("cluster", sinks.tuple_text(F.col("cluster"), F.col("size")).alias("line"))
    sinks.write_lines(lines, "line", output_path, order_by=["cluster"])
    return result


def pruning_partition_job(
    spark: SparkSession,
    graph_path: str,
    output_path: str,
    rounds: int = PRUNING_ROUNDS,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Pruning propagation over adjacency text files; writes ``(cluster,size)`` lines."""
    adj = adjacency_from_lines(read_text_lines(spark, graph_path), quarantine_path)
    snaps = pruning_from_adjacency(
        spark, adj, _seeds(adj, SPREAD_SEEDS_PER_FILE), fresh_dir(spark, "pruning"), rounds
    )
    result = snaps.read(rounds).select("id", "cluster")
    sizes = gr.cluster_sizes(result)
    lines = sizes.select("cluster", sinks.tuple_text(F.col("cluster"), F.col("size")).alias("line"))
    sinks.write_lines(lines, "line", output_path, order_by=["cluster"])
    return result
