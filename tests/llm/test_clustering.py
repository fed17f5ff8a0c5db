import math

import pytest
from pyspark.sql import functions as F

from priceflow.llm import clustering, queries
from tests.building import read_table
from tests.comparing import assert_same_rows, get_physical_plan, collect_records
from tests.llm.texts import sha256


def reference_clustering(rows):
    quantized_rows = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == 64
        and all(value is not None and math.isfinite(value) for value in vector)
    ]
    candidates = sorted(
        quantized_rows, key=lambda row: (row[0] is None, sha256(f"2:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in candidates[:40]]

    def find_nearest_centroid(vector):
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(5):
        labels = [find_nearest_centroid(vector)[1] for _, vector in quantized_rows]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(quantized_rows, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    assignments = [find_nearest_centroid(vector) for _, vector in quantized_rows]
    return [
        {
            "vec_id": vec_id,
            "cluster": cluster,
            "distance": distance,
            "cluster_inertia": sum(
                squared_distance
                for squared_distance, label in assignments
                if label == cluster
            ),
            "inertia": sum(squared_distance for squared_distance, _ in assignments),
            "centroid_sha256": sha256(",".join(map(str, centroids[cluster]))),
        }
        for (vec_id, _), (distance, cluster) in zip(quantized_rows, assignments)
    ]


@pytest.mark.parametrize("count", [0, 1, 25, 500])
def test_query_matches_reference_kmeans(spark, tiny_dir, embeddings_folder, count):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_table(tiny_dir, "embeddings")
    ][:count]
    rows += rows[:30] + [(None, vector) for _, vector in rows[:2]]
    rows += [(-1, [invalid] * 64) for invalid in (None, math.nan, -math.inf)] + [
        (-2, None),
        (-3, []),
        (-4, [0.5] * 65),
    ]
    result_df = queries.centroid_clustering(spark, embeddings_folder(rows))
    assert_same_rows(result_df, reference_clustering(rows))
    assert "Exchange" not in get_physical_plan(result_df)


def test_ties_resolve_to_lowest_cluster_id_and_means_round_down(
    spark, embeddings_folder
):
    rows = list(
        enumerate([(i % 7 - 3) / 256, (i % 11 - 5) / 256] * 32 for i in range(200))
    )
    assert_same_rows(
        queries.centroid_clustering(spark, embeddings_folder(rows)),
        reference_clustering(rows),
    )


def test_inertia_is_exact_beyond_64_bits_and_other_columns_are_preserved(embeddings):
    max_value = 2**29 - 1
    df = embeddings(
        [[max_value, max_value], [-max_value, -max_value]] * 20
        + [[max_value + 1, 0], None]
    )
    df = df.select(
        "*", *[F.lit(name).alias(name) for name in ("draw", "vector", "nearest")]
    )
    model = clustering.fit_kmeans(df, dimensions=2, clusters=1, rounds=1)
    assert (model.centroids.tolist(), model.sizes, model.inertias) == (
        [[0, 0]],
        [40],
        [80 * max_value**2],
    )
    assigned_rows = collect_records(
        clustering.assign_clusters(df, model).orderBy("vec_id")
    )
    assert [row.pop("nearest") for row in assigned_rows] == [
        {"cluster": 0, "distance": 2 * max_value**2}
    ] * 40 + [None] * 2
    assert_same_rows(assigned_rows, df.drop("nearest"))
