"""A synthetic shop dataset, including invalid rows, that is small enough to verify by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.plans.daily import Sources
from quayside.plans.runs import Runs
from quayside.sources.csv_files import CsvLayout
from quayside.sources.inputs import LIVE_TABLES
from tests.helpers import at, day, make_df

PLAIN_CSV = CsvLayout(numbered=False, line_breaks=False)

ARCHIVE_CSVS = {
    "users": """user_id,birth_date,gender
1,5/3/85,female
3,1/1/68,NaN
3,1/1/69,male
0,1/1/90,male
4,31/4/90,male
""",
    "products": """product_id,name,price
1,"чай, зелёный",70
2,salt,
5,soap,-1
""",
    "orders": """order_id,creation_time,product_ids,product_quant
1,24/8/22 9:05,"[2, 1, 5]","[1, 3, 1]"
3,25/8/22 0:00,"[1, 2]",[300]
""",
    "user_actions": """user_id,order_id,action,action_time
1,1,create_order,24/8/22 9:05
2,2,create_order,24/8/22 9:06
4,3,create_order,25/8/22 0:00
""",
}

LIVE_ROWS = {
    "src_users": [
        (1, None, "male", day("09-01"), at("09-01"), at("09-01")),
        (1, None, "female", day("09-01"), at("09-02 08:00"), at("09-02 08:00")),
        (70_000, None, None, None, at("09-01 09:00"), at("09-01 09:00")),
        (70_000, None, "male", None, at("09-04 08:00"), at("09-04 08:00")),
        (70_000, None, "other", None, at("09-04 07:00"), at("09-04 09:00")),
        (3, None, "male", None, None, at("09-01")),
    ],
    "src_products": [
        (1, "tea", 10, at("09-01 01:00"), at("09-01 01:00")),
        (1, "tea", 11, at("09-01 13:00"), at("09-01 13:00")),
        (1, "tea", 11, at("09-02 13:00"), at("09-02 13:00")),
        (1, "tea", -1, at("09-04 13:00"), at("09-04 13:00")),
        (2, "salt", None, at("09-04 13:00:00.5"), at("09-04 14:00")),
    ],
    "src_orders": [(10, at("09-01 23:59:59.9")), (11, at("09-02")), (12, at("09-04"))],
    "src_order_items": [
        (10, 2, 1, at("09-01 23:59:59.9")),
        (10, 1, None, at("09-01 23:59:59.1")),
        (11, 1, 255, at("09-02")),
        (11, 1, 256, at("09-02")),
        (11, 1, 1, None),
    ],
    "src_user_actions": [
        (1, 10, "create_order", at("09-01 23:59:59.1"), at("09-01 23:59:59.1")),
        (1, 10, "cancel_order", at("09-01 23:59:59.9"), at("09-06")),
        (1, 11, "create_order", at("09-02"), at("09-02")),
        (1, 12, "refund", at("09-04"), at("09-04")),
    ],
}

# These runs cover all live rows; the September 4 run has no input rows.
RUN_TIMES = [at("09-02"), at("09-03"), at("09-04"), at("09-05")]
ALL_RUNS = Runs.at(*RUN_TIMES)


def make_live_df(name: str) -> DataFrame:
    return make_df(f"src_{name}", LIVE_ROWS[f"src_{name}"])


def make_live_sources(*names: str) -> Sources:
    """Build DataFrames for the live tables in ``names``, or for all of them if none are given."""
    return {name: make_live_df(name) for name in names or LIVE_TABLES}
