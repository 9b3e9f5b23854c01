"""Nightly full refresh of the sales marts from the target tables."""

from __future__ import annotations

from collections.abc import Iterable

from quayside.marts import sales
from quayside.operators.arrays import explode_arrays
from quayside.plans import targets
from quayside.plans.append_load import read_target
from quayside.plans.runs import STAMP
from quayside.shop import ORDER_ARRAYS
from quayside.sources.tables import Table, overwrite
from quayside.sources.warehouse import Warehouse

# Maps each mart to the function that builds it from order lines, product history and actions.
SALES_MARTS = {
    sales.DAILY_REVENUE: sales.daily_revenue,
    sales.TOP_PRODUCTS: sales.weekly_top_products,
}


def refresh_sales_marts(
    warehouse: Warehouse, marts: Iterable[Table] = SALES_MARTS
) -> None:
    """Overwrite ``marts`` together from one snapshot of the merged or appended target tables.

    This is a full refresh, because a late-arriving cancel or price can affect any earlier day.
    """
    lines = explode_arrays(
        read_target(warehouse, targets.ORDERS).drop(STAMP), ORDER_ARRAYS
    )
    products = read_target(warehouse, targets.PRODUCTS)
    actions = read_target(warehouse, targets.USER_ACTIONS)
    actions = actions.withColumnRenamed("user_action", "action")
    changes = [
        overwrite(mart, SALES_MARTS[mart](lines, products, actions)) for mart in marts
    ]
    warehouse.publish(*changes)
