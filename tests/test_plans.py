"""Physical-plan checks: scans read only the needed columns with filters pushed down, and the
relational jobs stay in the JVM (no Python evaluation nodes)."""

from __future__ import annotations

import pytest

from meshwork.operators import components
from meshwork.plans import degrees, matrix, partition
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_degree_scan_reads_only_src(spark):
    plan = plan_of(degrees.degree_distribution(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<src:bigint>" in plan
    assert plan.count("HashAggregate") >= 4


def test_product_pushes_filters_and_prunes_columns(spark):
    plan = plan_of(matrix.sparse_matrix_product(spark, data_root("sf0.001")))
    assert "IsNotNull(v)" in plan and "EqualTo(matrix_name,M)" in plan
    assert "entry_id" not in plan


def test_seed_selection_limits_before_the_shuffle(spark):
    plan = plan_of(partition.select_seeds(spark, data_root("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("step", [components._large_star, components._small_star])
def test_component_steps_let_the_edges_of_a_hub_stream_by(spark, tmp_path, step):
    star = spark.createDataFrame([(v, 0) for v in range(1, 50)], "u bigint, v bigint")
    plan = plan_of(step(star, str(tmp_path / "smallest")))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert "HashAggregate" not in plan.split("Exchange hashpartitioning(u", 1)[1]


@pytest.mark.parametrize(
    "query",
    [
        degrees.degree_distribution,
        degrees.edge_list_profile,
        matrix.sparse_matrix_product,
        partition.pregel_partition,
        partition.pruning_partition,
    ],
)
def test_no_python_evaluation(spark, query):
    plan = plan_of(query(spark, data_root("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonMapInArrow" not in plan and "MapInPandas" not in plan


def test_pruning_round_shuffles_only_the_messages(spark):
    from pyspark.sql import functions as F

    from meshwork.operators import graph as gr
    from meshwork.operators import partition as pt
    from meshwork.operators.edgestore import build_edge_store
    from meshwork.runtime import fresh_dir
    from meshwork.sources.snapshots import RoundSnapshots

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        adj = spark.read.parquet(data_root("sf0.001") + "/adjacency_lists.parquet")
        store = build_edge_store(spark, pt.distinct_edges(gr.graph_edges_of(adj)), fresh_dir(spark, "s"))
        assert not store.has_hot
        snaps = RoundSnapshots(spark, fresh_dir(spark, "st"), bucket_by=["id"], buckets=store.buckets)
        seeds = spark.createDataFrame([(1,)], "id bigint")
        state = snaps.write(gr.initial_labels(gr.line_vertices(adj), seeds), 0)
        messages = store.out_edges(state.select("id", "cluster")).select(F.col("dst").alias("id"), "cluster")
        plan = plan_of(gr.adopt_labels(state, gr.merge_max_label(messages), "inner"))
        assert plan.count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_component_steps_split_a_hub(spark):
    from meshwork.operators import components
    from meshwork.operators.storage import materialize
    from meshwork.runtime import fresh_dir

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        # Vertex 0 is linked with every other one.
        star = spark.range(1, 40001).selectExpr("id AS u", "0L AS v").repartition(8)
        edges = materialize(star, fresh_dir(spark, "star"))
        step = components._large_star(edges, fresh_dir(spark, "least"))
        assert len(step.collect()) == 40000
        assert "skew=true" in plan_of(step)
    finally:
        for key in settings:
            spark.conf.unset(key)
