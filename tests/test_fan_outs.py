"""Tests that high fan-out jobs spread hot-key pairs across tasks and avoid unnecessary pairs."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import customer, collect_tuples, parse_utc, write_extracts
from vaultmere.operators import graph
from vaultmere.plans.fraud import identities
from vaultmere.plans.governance import grants
from vaultmere.registry import JOBS

HUB_DEGREE = 400


def make_hub_lineage():
    edges = [(f"c.s.in{n}", "c.s.hub") for n in range(HUB_DEGREE)]
    edges += [("c.s.hub", f"c.s.out{n}") for n in range(HUB_DEGREE)]
    return [
        {"record_id": record_id, "event_time": parse_utc("2025-06-01")}
        | dict(zip(["source_table_full_name", "target_table_full_name"], edge))
        for record_id, edge in enumerate(edges)
    ]


@pytest.fixture(scope="module")
def hot_source(spark, tmp_path_factory):
    column = {"catalog_name": "c", "schema_name": "s", "column_name": "ssn"}
    grant = {"privilege_type": "SELECT", "table_catalog": "c"}
    return write_extracts(
        tmp_path_factory.mktemp("hot"),
        catalog_columns=[column | {"table_name": f"in{n}"} for n in range(HUB_DEGREE)],
        catalog_grants=[grant | {"grantee": f"user{n}"} for n in range(HUB_DEGREE)],
        catalog_tags=[column | {"table_name": "in0", "tag_name": "pii_category"}],
        customers_raw=[customer(n, zip="10001") for n in range(HUB_DEGREE)],
        table_lineage=make_hub_lineage(),
    )


def spy_on_joins(module, monkeypatch):
    """Patch the module's many-to-many join and return a live list of partition sizes per call."""
    original_join = module.many_to_many_join
    partition_sizes = []

    def join_spy(*args):
        joined_df = original_join(*args)
        partition_sizes.append(
            [
                size
                for _, size in collect_tuples(
                    joined_df.groupBy(spark_partition_id()).count()
                )
            ]
        )
        return joined_df

    monkeypatch.setattr(module, "many_to_many_join", join_spy)
    return partition_sizes


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize(
    ("job", "module", "rows"),
    [
        ("effective_access", grants, HUB_DEGREE * HUB_DEGREE),
        ("customer_fuzzy_matches", identities, HUB_DEGREE * (HUB_DEGREE - 1) // 2),
        ("lineage_impact", graph, HUB_DEGREE * (HUB_DEGREE + 2)),
    ],
)
def test_hot_key_pairs_are_distributed_across_tasks(
    spark, hot_source, monkeypatch, set_conf, broadcast_limit, job, module, rows
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    partition_sizes = spy_on_joins(module, monkeypatch)
    assert JOBS[job](spark, hot_source).count() == rows
    largest_join = max(partition_sizes, key=sum)
    assert sum(largest_join) == HUB_DEGREE * HUB_DEGREE and max(
        largest_join
    ) < 0.45 * sum(largest_join)


def test_pii_propagation_traverses_hub_only_from_tagged_source(
    spark, hot_source, monkeypatch
):
    partition_sizes = spy_on_joins(graph, monkeypatch)
    assert JOBS["pii_propagation"](spark, hot_source).count() == HUB_DEGREE + 1
    assert sum(map(sum, partition_sizes)) == HUB_DEGREE + 1
