"""Physical plans stay JVM-side, partition their windows and prune their scans."""

from __future__ import annotations

import pytest

from marquee.operators import analytics, rating_lines, sketches
from marquee.plans import queries as q
from marquee.plans.workspace import materialize


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(plan):
    yield plan
    for place in range(plan.children().size()):
        yield from _nodes(plan.children().apply(place))


def test_parse_plan_has_no_python_and_no_single_partition_window(spark, sf001):
    plan = _plan(q.ratings(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "Window" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = q.movie_stats(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "file_modified" not in plan


def test_catalog_join_is_broadcast(spark, sf001):
    df = q.movie_summary(spark, sf001)
    df.collect()
    assert "BroadcastHashJoin" in _plan(df)


def test_top_k_is_distributed(spark, sf001):
    plan = q.most_rated_movies(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job", [q.annotate_line_blocks, q.rating_block_index, q.file_ingest_audit, q.classified_rating_lines]
)
def test_lines_are_shuffled_once(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().initialPlan()
    shuffles = [node for node in _nodes(plan) if node.nodeName() == "Exchange"]
    # The other exchanges move a row per chunk, header or group, never the lines' texts.
    carriers = [node for node in shuffles if "value#" in node.output().mkString(" ")]
    assert len(shuffles) > len(carriers) == 1
    assert "REPARTITION_BY_COL" in carriers[0].simpleString(100)


def test_every_line_is_written_once_with_its_outcome(spark, sf001):
    written = q.write_rating_lines(spark, sf001)
    lines = q.rating_lines_table(spark, sf001).select("source_file", "line_no").distinct()
    assert written.count() == lines.count()
    assert written.select("source_file", "line_no").exceptAll(lines).count() == 0
    folders = {path.split("LineKind=")[1].split("/")[0] for path in written.inputFiles()}
    assert folders == {"header", "rating", *rating_lines.REJECT_REASONS}
    assert written.where("LineKind = 'rating' and (value is not null or Rating is null)").count() == 0


def test_large_rows_are_written_a_few_at_a_time(spark, scratch):
    import pyarrow.parquet as pq

    rows = spark.range(0, 24, 1, 1).selectExpr("id", "transform(sequence(1, 500000), i -> xxhash64(i, id)) AS numbers")
    table = materialize(rows, f"{scratch}/large", large_rows=True)
    assert table.selectExpr("sum(size(numbers))").first()[0] == 24 * 500_000
    (path,) = table.inputFiles()
    groups = pq.ParquetFile(path.removeprefix("file://")).metadata
    assert max(groups.row_group(k).num_rows for k in range(groups.num_row_groups)) <= 12


def _exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().initialPlan()
    return [node for node in _nodes(plan) if "Exchange" in node.nodeName()]


def test_distinct_raters_are_sketched_after_ratings_met_by_movie(spark):
    ratings = spark.range(100).selectExpr("int(id % 7) MovieID", "int(id) CustomerID")
    (exchange,) = _exchanges(sketches.approx_distinct_raters_per_movie(ratings))
    assert "CustomerID" in exchange.output().mkString(" ")  # the pairs move, not 13 KB for each movie and task


def test_prior_record_moves_ratings_once_for_their_customers(spark):
    ratings = spark.range(100).selectExpr(
        "int(id % 7) MovieID", "int(id % 11) CustomerID", "int(id % 5 + 1) Rating", "date_add(date'2005-01-01', int(id % 20)) Date"
    )
    by_customer = [node for node in _exchanges(analytics.rating_prior_record(ratings)) if "hashpartitioning(CustomerID" in node.simpleString(100)]
    assert len(by_customer) == 1
