import bisect
import random

import pytest
from pyspark.sql.functions import col, desc

from tests.support import assert_same_rows
from tillwatch.operators import binning, ordering
from tillwatch.operators.alerts import with_rank_and_band
from tillwatch.operators.binning import BinEdges, with_bin_index
from tillwatch.operators.ordering import (
    get_top_n_rows,
    with_row_number,
    with_running_totals,
)
from tillwatch.sources.scratch import create_local_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_row_numbers_are_consecutive_with_many_ties(spark):
    rng = random.Random(0)
    records = [
        {"id": row_id, "score": rng.choice([0.5, rng.random()])}
        for row_id in rng.sample(range(2_000), 2_000)
    ]
    ranked_df = with_row_number(
        create_local_dataframe(spark, records, "id int, score double"),
        [desc("score"), "id"],
        "rank",
        1,
        "n",
    )
    sorted_records = sorted(
        records, key=lambda record: (-record["score"], record["id"])
    )
    assert_same_rows(
        ranked_df.select("id", "rank", "n"),
        [(row["id"], rank, 2_000) for rank, row in enumerate(sorted_records, 1)],
    )


def test_row_number_handles_empty_input(spark):
    assert with_row_number(spark.range(0), ["id"], "position").collect() == []


def test_running_totals_span_partitions_and_reset_per_group(spark):
    rng = random.Random(1)
    records = [
        {
            "g": rng.choice(["big", "big", "big", "small", None]),
            "t": t,
            "n": rng.randrange(5),
        }
        for t in range(600)
    ]
    result_df = with_running_totals(
        create_local_dataframe(spark, records, "g string, t int, n int"),
        ["g"],
        [desc("t")],
        ["n"],
    )

    def sum_group_from(group, start):
        return sum(
            record["n"]
            for record in records
            if record["g"] == group and record["t"] >= start
        )

    expected = [
        (row["t"], sum_group_from(row["g"], row["t"]), sum_group_from(row["g"], 0))
        for row in records
    ]
    assert_same_rows(result_df.select("t", "running_n", "all_n"), expected)


@pytest.mark.parametrize(
    "ranked_at_once", [100_000, 50], ids=["few survivors", "too many for one task"]
)
@pytest.mark.parametrize("count", [0, 1, 400, 5_000])
def test_top_n_rows_are_exact_with_many_ties(spark, monkeypatch, ranked_at_once, count):
    monkeypatch.setattr(ordering, "MAX_ROWS_RANKED_AT_ONCE", ranked_at_once)
    rng = random.Random(2)
    records = [
        {"id": n, "score": rng.choice([0.8, rng.random()])}
        for n in rng.sample(range(2_000), 2_000)
    ]
    df = create_local_dataframe(spark, records, "id int, score double")
    top_df = get_top_n_rows(df, [desc("score"), "id"], -col("score"), count, "place")
    top_records = sorted(records, key=lambda record: (-record["score"], record["id"]))[
        :count
    ]
    assert_same_rows(
        top_df.select("place", "id"),
        [(rank, row["id"]) for rank, row in enumerate(top_records, 1)],
    )
    assert "Coalesce" not in top_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("count", [1, 2, 7, 1_003])
def test_ranks_and_deciles_of_tied_scores_use_single_sort(spark, monkeypatch, count):
    rng = random.Random(count)
    rows = [
        (n, rng.randrange(9), rng.choice([0.3, 0.5, 0.5, round(rng.random(), 1)]))
        for n in range(count)
    ]
    descending_rows = sorted(rows, key=lambda row: (-row[2], row[1], row[0]))
    ascending_rows = sorted(rows, key=lambda row: (row[2], row[1], row[0]))
    edges = [(count - 1) * decile for decile in range(1, 10)]
    deciles = {
        row: f"D{bisect.bisect_left(edges, 10 * index) + 1}"
        for index, row in enumerate(ascending_rows)
    }
    expected = [
        (row[0], rank, deciles[row]) for rank, row in enumerate(descending_rows, 1)
    ]
    scored_df = spark.createDataFrame(
        rows, "row_id bigint, step int, anomaly_score double"
    )
    repartition_calls = []
    original_repartition = type(scored_df).repartitionByRange
    monkeypatch.setattr(
        type(scored_df),
        "repartitionByRange",
        lambda *args: repartition_calls.append(args) or original_repartition(*args),
    )
    assert_same_rows(
        with_rank_and_band(scored_df).select("row_id", "anomaly_rank", "alert_decile"),
        expected,
    )
    assert len(repartition_calls) == 1


@pytest.mark.parametrize(
    "max_edges", [binning.MAX_EDGES, 100], ids=["broadcast", "shuffled"]
)
def test_bin_index_matches_bisect_for_any_edge_count(spark, monkeypatch, max_edges):
    monkeypatch.setattr(binning, "MAX_EDGES", max_edges)
    edges_by_length = {
        length: list(range(0, 2 * length, 2))
        for length in (0, 1, 127, 128, 129, 16_384, 17_000)
    }
    records = [
        {"length": length, "edge_no": edge_no, "edge": edge}
        for length, edges in edges_by_length.items()
        for edge_no, edge in enumerate(edges, 1)
    ]
    bin_edges = BinEdges.measure(
        create_local_dataframe(spark, records, "length int, edge_no int, edge int"),
        "length",
    )
    values = [*range(-1, 520), *range(32_500, 33_100), 10**6]
    df = create_local_dataframe(
        spark,
        [{"length": length, "x": x} for length in edges_by_length for x in values],
        "length int, x int",
    )
    expected = [
        (length, x, bisect.bisect(edges_by_length[length], x) if length else None)
        for length in edges_by_length
        for x in values
    ]
    assert_same_rows(
        with_bin_index(df, bin_edges, col("x"), "passed").select(
            "length", "x", "passed"
        ),
        expected,
    )
