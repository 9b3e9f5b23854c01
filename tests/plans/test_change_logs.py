from __future__ import annotations

from quayside.plans import change_logs
from quayside.plans.change_logs import PRODUCT_HISTORY, USER_STATES
from quayside.plans.merge import read_current_versions, read_history_as_of
from tests.helpers import at, bag, collect_tables, day, make_df, stopping_before_commit
from tests.odd_tables import generate_edge_case_tables


def make_price_changes(*changes: tuple[int, str]):
    return make_df(
        "src_products", [(1, "tea", price, at(d), at(d)) for price, d in changes]
    )


def test_merging_edge_case_batches_with_replay_matches_full_rebuild(
    warehouse, any_size
):
    rows = generate_edge_case_tables(seed=2)["src_products"]
    for batch in (rows[:60], rows[60:], rows[:60]):
        batch_df = make_df("src_products", batch)
        warehouse.publish(change_logs.merge_product_changes(warehouse, batch_df))
    merged_tables = collect_tables(warehouse)
    changes_df = make_df("src_products", rows)
    partitioner = change_logs.build_product_partitioner(changes_df)
    warehouse.publish(change_logs.rebuild_product_history(changes_df, partitioner))
    assert collect_tables(warehouse) == merged_tables


def test_month_partitions_before_batch_are_not_rewritten_or_read(warehouse):
    initial_df = make_price_changes((1, "06-01"), (2, "06-15"), (3, "08-15"))
    warehouse.publish(change_logs.merge_product_changes(warehouse, initial_df))
    june_partition = warehouse.partitions(PRODUCT_HISTORY)[day("06-01")]
    warehouse.publish(
        change_logs.merge_product_changes(warehouse, make_price_changes((9, "07-10")))
    )
    assert warehouse.partitions(PRODUCT_HISTORY)[day("06-01")] == june_partition

    snapshot_df = read_history_as_of(warehouse, PRODUCT_HISTORY, at("07-10"))
    assert bag(snapshot_df.select("price", "record_end")) == bag([(9, at("08-15"))])
    assert not [file for file in snapshot_df.inputFiles() if june_partition[0] in file]
    assert [
        v.price for v in read_current_versions(warehouse, PRODUCT_HISTORY).collect()
    ] == [3]


def test_user_batch_merge_is_atomic_and_idempotent(warehouse):
    rows = generate_edge_case_tables(seed=2)["src_users"]

    def merge_batch(batch: list[tuple]) -> dict:
        warehouse.publish(
            change_logs.merge_user_changes(warehouse, make_df("src_users", batch))
        )
        return collect_tables(warehouse)

    initial_tables = merge_batch(rows[:50])
    with stopping_before_commit(USER_STATES):
        merge_batch(rows[50:])
    assert collect_tables(warehouse) == initial_tables
    assert (
        initial_tables
        != merge_batch(rows[50:])
        == merge_batch(rows[:50])
        == merge_batch([])
    )
