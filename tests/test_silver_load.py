"""Large extracts are validated in a single pass, with the same results as small ones."""

import pytest

from tests.helpers import collect_multiset
from vaultmere.plans.medallion import silver
from vaultmere.settings import RUN_TIME
from vaultmere.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("rows", ["true", "false", "amount IS NULL"])
def test_single_pass_load_writes_table_and_quarantine(
    spark, warehouse, awkward_source, rows
):
    entity = silver.TRANSACTIONS
    raw_df = entity.read_raw(spark, awkward_source).filter(rows)
    stored_tables = silver.load(warehouse, {entity: raw_df}, RUN_TIME)
    published_df = spark.table(warehouse.sql_name(entity.table))
    assert (
        collect_multiset(stored_tables[entity.table])
        == collect_multiset(published_df)
        == collect_multiset(entity.accepted(raw_df))
    )
    assert collect_multiset(stored_tables[entity.quarantine]) == collect_multiset(
        entity.rejected(raw_df)
    )
    assert stored_tables[entity.quarantine].dtypes == entity.rejected(raw_df).dtypes
    assert warehouse.superseded(entity.table) == []


def test_rejected_rows_are_not_published_when_quarantine_write_fails(
    spark, warehouse, awkward_source, monkeypatch
):
    def failing_replace(self, table, df):
        assert not set(df.inputFiles()) & set(raw_df.inputFiles())
        raise OSError("stopped on purpose")

    entity = silver.TRANSACTIONS
    raw_df = entity.read_raw(spark, awkward_source)
    monkeypatch.setattr(Warehouse, "replace", failing_replace)
    with pytest.raises(OSError, match="stopped on purpose"):
        silver.load(warehouse, {entity: raw_df}, RUN_TIME)
    published_df = spark.table(warehouse.sql_name(entity.table))
    assert (
        collect_multiset(entity.stored(warehouse))
        == collect_multiset(published_df)
        == collect_multiset(entity.accepted(raw_df))
    )
    assert len(warehouse.superseded(entity.table)) == 1
