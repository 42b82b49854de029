"""Degree jobs over the edge list: histograms, per-vertex degrees, profiles and maintained tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshwork.operators import degrees as deg
from meshwork.operators.combine import single_row
from meshwork.runtime import fresh_dir, list_children, new_attempt, write_marker
from meshwork.sources import catalog, sinks, tables
from meshwork.sources.lines import read_edges_lenient, read_plain_lines

HISTOGRAM_SCHEMA = T.StructType(
    [T.StructField("degree", T.LongType()), T.StructField("n_vertices", T.LongType())]
)
DEGREE_TABLE_SCHEMA = T.StructType(
    [T.StructField("vertex", T.LongType()), T.StructField("degree", T.LongType())]
)


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return tables.graph_edges(spark, root)


# ----------------------------------------------------------------------------------------------
# Histograms
# ----------------------------------------------------------------------------------------------

DEGREE_DISTRIBUTION_SQL = """
SELECT degree, count(*) AS n_vertices
FROM (SELECT src, count(*) AS degree FROM graph_edges GROUP BY src)
GROUP BY degree
"""


def degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """(degree, n_vertices): out-degree histogram; every row counts, a NULL src is one source."""
    return deg.degree_distribution(_edges(spark, root))


def degree_distribution_job(spark: SparkSession, edges_path: str, output_path: str) -> DataFrame:
    """Read ``src,dst`` text files with the declared two-column schema and write the
    out-degree histogram as ``degree<TAB>n_vertices`` lines ordered by degree."""
    edges = read_edges_lenient(read_plain_lines(spark, edges_path))
    histogram = deg.degree_distribution(edges)
    sinks.write_delimited(histogram, output_path, "\t", order_by=["degree"])
    return sinks.read_delimited(spark, output_path, HISTOGRAM_SCHEMA, "\t")


IN_DEGREE_DISTRIBUTION_SQL = """
SELECT degree, count(*) AS n_vertices
FROM (SELECT dst, count(*) AS degree FROM graph_edges WHERE dst IS NOT NULL GROUP BY dst)
GROUP BY degree
"""


def in_degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """(degree, n_vertices): in-degree histogram over rows with a target."""
    return deg.degree_histogram(deg.in_degree(_edges(spark, root).select("dst")))


SIMPLE_GRAPH_DEGREE_DISTRIBUTION_SQL = """
SELECT degree, count(*) AS n_vertices
FROM (
  SELECT src, count(*) AS degree
  FROM (SELECT DISTINCT src, dst FROM graph_edges
        WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
  GROUP BY src)
GROUP BY degree
"""


def simple_graph_degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """(degree, n_vertices) after reducing to distinct pairs without self-loops or NULL ends."""
    return deg.degree_distribution(deg.simple_graph(_edges(spark, root)))


DEGREE_HISTOGRAM_TEXT_SQL = DEGREE_DISTRIBUTION_SQL


def degree_histogram_text(spark: SparkSession, root: str) -> DataFrame:
    """Write the histogram as ordered ``degree<TAB>n_vertices`` lines to a fresh folder and
    return the rows read back from it."""
    folder = fresh_dir(spark, "degree-histogram")
    sinks.write_delimited(degree_distribution(spark, root), folder, "\t", order_by=["degree"])
    return sinks.read_delimited(spark, folder, HISTOGRAM_SCHEMA, "\t")


# ----------------------------------------------------------------------------------------------
# Per-vertex results
# ----------------------------------------------------------------------------------------------

OUT_DEGREE_SQL = "SELECT src AS vertex, count(*) AS degree FROM graph_edges GROUP BY src"


def out_degree(spark: SparkSession, root: str) -> DataFrame:
    """(vertex, degree): rows per src, a NULL src being one vertex."""
    return deg.out_degree(_edges(spark, root).select("src"))


EDGE_VERTEX_SET_SQL = """
SELECT id, bool_or(s) AS as_source, bool_or(t) AS as_target
FROM (SELECT src AS id, true AS s, false AS t FROM graph_edges
      UNION ALL SELECT dst, false, true FROM graph_edges)
WHERE id IS NOT NULL
GROUP BY id
"""


def edge_vertex_set(spark: SparkSession, root: str) -> DataFrame:
    """(id, as_source, as_target) for every non-NULL id of the edge list."""
    return deg.vertex_roles(_edges(spark, root).select("src", "dst"))


TOP_OUT_DEGREE_VERTICES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY degree DESC, vertex) AS INTEGER) AS rank, vertex, degree
FROM (SELECT src AS vertex, count(*) AS degree FROM graph_edges
      WHERE src IS NOT NULL GROUP BY src)
ORDER BY degree DESC, vertex
LIMIT 100
"""


def top_out_degree_vertices(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """(rank, vertex, degree): the ``k`` sources with the highest out-degree."""
    edges = _edges(spark, root).filter(F.col("src").isNotNull()).select("src")
    return deg.top_by_degree(deg.out_degree(edges), k)


EDGE_LIST_PROFILE_SQL = """
SELECT
  (SELECT count(*) FROM graph_edges) AS n_rows,
  (SELECT count(DISTINCT edge_id) FROM graph_edges) AS n_edge_ids,
  (SELECT count(*) - count(DISTINCT edge_id) FROM graph_edges) AS n_redelivered,
  (SELECT count(*) FROM graph_edges WHERE src IS NULL) AS n_null_src,
  (SELECT count(*) FROM graph_edges WHERE dst IS NULL) AS n_null_dst,
  (SELECT count(*) FROM graph_edges WHERE src = dst) AS n_self_loops,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM graph_edges
                         WHERE src IS NOT NULL AND dst IS NOT NULL)) AS n_distinct_pairs,
  (SELECT count(DISTINCT src) FROM graph_edges) AS n_sources,
  (SELECT count(DISTINCT id) FROM (SELECT src AS id FROM graph_edges
                                   UNION ALL SELECT dst FROM graph_edges)) AS n_vertices,
  (SELECT max(c) FROM (SELECT count(*) AS c FROM graph_edges
                       WHERE src IS NOT NULL GROUP BY src)) AS max_out_degree
"""


def edge_list_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row of sizes and dirt counts of the edge list."""
    edges = _edges(spark, root)
    ends = edges.select("src", "dst")
    pairs = ends.filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    sources = deg.out_degree(ends.filter(F.col("src").isNotNull()).select("src"))
    ids = deg.vertex_ids(ends)
    ids_seen = edges.select("edge_id").distinct()
    parts = [
        edges.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("src").isNull(), 1)).alias("n_null_src"),
            F.count(F.when(F.col("dst").isNull(), 1)).alias("n_null_dst"),
            F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("n_self_loops"),
        ),
        ids_seen.agg(F.count(F.lit(1)).alias("n_edge_ids")),
        pairs.agg(F.count(F.lit(1)).alias("n_distinct_pairs")),
        sources.agg(
            F.count(F.lit(1)).alias("n_sources"), F.max("degree").alias("max_out_degree")
        ),
        ids.agg(F.count(F.lit(1)).alias("n_vertices")),
    ]
    row = single_row(parts)
    return row.select(
        "n_rows",
        "n_edge_ids",
        (F.col("n_rows") - F.col("n_edge_ids")).alias("n_redelivered"),
        "n_null_src",
        "n_null_dst",
        "n_self_loops",
        "n_distinct_pairs",
        "n_sources",
        "n_vertices",
        "max_out_degree",
    )


DEDUPE_EDGE_DELIVERIES_SQL = """
SELECT DISTINCT edge_id, src, dst, created_at FROM graph_edges
"""


def dedupe_edges(edges: DataFrame) -> DataFrame:
    """One row per edge_id (copies of a delivery are identical, so any copy will do)."""
    return edges.dropDuplicates(["edge_id"]).select("edge_id", "src", "dst", "created_at")


def dedupe_edge_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Drop repeated deliveries, write the cleaned edge table, and return it."""
    folder = fresh_dir(spark, "edges-deduped")
    dedupe_edges(_edges(spark, root)).write.parquet(folder)
    return spark.read.parquet(folder)


# ----------------------------------------------------------------------------------------------
# Catalog table
# ----------------------------------------------------------------------------------------------


def degree_distribution_through_table(spark: SparkSession, edges: DataFrame, table: str) -> DataFrame:
    """Reload ``table`` from the edges, replace it by (vertex, degree) computed from itself, and
    return the histogram read from the table.

    The replacement is staged and swapped in atomically (see :mod:`meshwork.sources.catalog`), so
    a failure leaves the previous complete contents.
    """
    catalog.load_table(spark, table, edges.select("src", "dst"), DEGREE_TABLE_SCHEMA)
    degrees = spark.sql(
        "SELECT vertex, count(*) AS degree FROM IDENTIFIER(:t) GROUP BY vertex", args={"t": table}
    )
    catalog.overwrite_table(spark, table, degrees)
    return spark.sql(
        "SELECT degree, count(*) AS n_vertices FROM IDENTIFIER(:t) GROUP BY degree",
        args={"t": table},
    )


DEGREE_DISTRIBUTION_CATALOG_SQL = DEGREE_DISTRIBUTION_SQL


def degree_distribution_catalog(
    spark: SparkSession, root: str, table: str = "vertex_out_degrees"
) -> DataFrame:
    """(degree, n_vertices) computed through the catalog table ``table``."""
    return degree_distribution_through_table(spark, _edges(spark, root), table)


def degree_distribution_catalog_job(spark: SparkSession, edges_path: str, table: str) -> DataFrame:
    """The catalog job over ``src,dst`` text files."""
    edges = read_edges_lenient(read_plain_lines(spark, edges_path))
    return degree_distribution_through_table(spark, edges, table)


# ----------------------------------------------------------------------------------------------
# Degree table maintained by daily batches
# ----------------------------------------------------------------------------------------------


def merge_degree_batch(current: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Add a batch's per-source row counts (``vertex``, ``delta``) to a (vertex, degree) table;
    keys match NULL-safely, so NULL sources are one vertex."""
    if current is None:
        return delta.select("vertex", F.col("delta").alias("degree"))
    old = current.select(F.col("vertex").alias("v_old"), "degree")
    merged = old.join(delta, old["v_old"].eqNullSafe(delta["vertex"]), "full")
    return merged.select(
        F.when(F.col("v_old").isNotNull() | F.col("vertex").isNull(), F.col("v_old"))
        .otherwise(F.col("vertex"))
        .alias("vertex"),
        (F.coalesce(F.col("degree"), F.lit(0)) + F.coalesce(F.col("delta"), F.lit(0))).alias("degree"),
    )


def upsert_degrees_by_day(
    spark: SparkSession, edges: DataFrame, table_root: str, batch: str | None = None
) -> DataFrame:
    """Add the edges not yet counted in a degree table, by day (UTC calendar day of created_at).

    ``edges`` holds, for every day it touches, all edges known so far.  The table is a series of
    versions under ``table_root``, each with the rows it counted per day and source beside it.  A
    call merges what exceeds the earlier counts into the latest version with one write, so edges
    that arrive late for a counted day are added and re-applying a batch changes nothing.  Then it
    adds one commit record naming the new version and its days; a batch that failed before its
    record is simply applied again.

    With a ``batch`` name, ``edges`` are instead only those that arrived with that batch, of whatever
    days: all of them are added, unless a batch of that name was added before.  A table is kept in
    one of the two ways.
    """
    commits_dir = f"{table_root}/_commits"
    commits = len(list_children(spark, commits_dir))
    # One short line per day or named batch: commit number, name, version.
    records = [r["value"].split("\t") for r in spark.read.text(commits_dir).collect()] if commits else []
    current = spark.read.parquet(max((int(n), version) for n, _, version in records)[1]) if records else None
    if batch is not None and any(name == f"batch {batch}" for _, name, _ in records):
        return current
    day = F.coalesce(F.to_date("created_at").cast("string"), F.lit("none")) if batch is None else F.lit(f"batch {batch}")
    counted = edges.groupBy(day.alias("day"), F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("n"))
    if records:
        stored = set(list_children(spark, f"{table_root}/versions"))
        versions = sorted({version for _, _, version in records})
        if any(f"{version.rsplit('/', 1)[1]}-counts" not in stored for version in versions):
            raise ValueError(f"{table_root} has no counts by day; build the table anew in an empty folder")
        known = spark.read.parquet(*[f"{version}-counts" for version in versions])
        known = known.groupBy(F.col("day").alias("d"), F.col("vertex").alias("v")).agg(F.sum("n").alias("before"))
        same = (F.col("day") == F.col("d")) & F.col("vertex").eqNullSafe(F.col("v"))
        more = (F.col("n") - F.coalesce("before", F.lit(0))).alias("n")
        counted = counted.join(known, same, "left").select("day", "vertex", more).filter("n > 0")
    version = new_attempt(f"{table_root}/versions")
    counted.write.mode("errorifexists").parquet(f"{version}-counts")
    added = spark.read.schema("day string, vertex long, n long").parquet(f"{version}-counts")
    days = sorted(r["day"] for r in added.select("day").distinct().collect())
    if days:
        delta = added.groupBy("vertex").agg(F.sum("n").alias("delta"))
        merge_degree_batch(current, delta).write.mode("errorifexists").parquet(version)
        lines = "".join(f"{commits}\t{d}\t{version}\n" for d in days)
        write_marker(spark, f"{commits_dir}/commit-{commits:09d}", lines)
        current = spark.read.parquet(version)
    return spark.createDataFrame([], DEGREE_TABLE_SCHEMA) if current is None else current


EDGE_DEGREE_TABLE_UPSERT_SQL = OUT_DEGREE_SQL


def edge_degree_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """(vertex, degree) after merging every daily batch of edges into an empty table."""
    table_root = fresh_dir(spark, "degree-table")
    return upsert_degrees_by_day(spark, _edges(spark, root), table_root)
