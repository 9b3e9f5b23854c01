from __future__ import annotations

from quayside.marts.orders import DAILY_ORDERS, refresh_daily_orders
from quayside.shop import CANCEL, CREATE
from tests.helpers import at, bag, collect_tables, day, make_df


def make_actions(*rows: tuple[int, str, str]):
    return make_df(
        "src_user_actions",
        [(1, order_id, action, at(d), at(d)) for order_id, action, d in rows],
    )


def test_late_actions_update_only_affected_partitions(warehouse):
    creates = [(1, CREATE, "09-01"), (2, CREATE, "09-02"), (3, CREATE, "09-03")]
    refresh_daily_orders(warehouse, make_actions(*creates, (4, CANCEL, "09-05")))
    unaffected_folders = warehouse.partitions(DAILY_ORDERS)[day("09-02")]

    late_df = make_actions(
        (1, CANCEL, "09-09"), (3, CREATE, "09-01"), (4, CREATE, "09-04")
    )
    refresh_daily_orders(warehouse, late_df)
    expected = [(day("09-01"), 2, 1), (day("09-02"), 1, 0), (day("09-04"), 1, 1)]
    assert bag(warehouse.read(DAILY_ORDERS)) == bag(expected)
    assert warehouse.partitions(DAILY_ORDERS)[day("09-02")] == unaffected_folders

    tables_before_rerun = collect_tables(warehouse)
    refresh_daily_orders(warehouse, late_df)
    assert collect_tables(warehouse) == tables_before_rerun
