from __future__ import annotations

from quayside.plans import archive, bootstrap, run_log, seller_feed, targets
from quayside.queries.imports import warehouse_bootstrap
from quayside.queries.sql_text import expand_subqueries
from quayside.sources.json_files import land_responses
from quayside.sources.warehouse import Warehouse
from tests.helpers import (
    at,
    collect_tables,
    make_df,
    reopen_warehouse,
    run_sql,
    stopping_before_commit,
)
from tests.odd_tables import generate_edge_case_tables
from tests.small_shop import ALL_RUNS, PLAIN_CSV, make_live_sources


def test_interrupted_bootstrap_resumes_without_rerunning_completed_steps(
    spark, warehouse, archive_folder
):
    landing_path = f"{archive_folder}/responses"
    land_responses(
        make_df("api_sellers", generate_edge_case_tables(seed=1)["api_sellers"]),
        landing_path,
    )

    def run_bootstrap(target_warehouse: Warehouse) -> Warehouse:
        bootstrap.bootstrap(
            target_warehouse,
            archive_folder,
            make_live_sources(),
            landing_path,
            at("09-05"),
            PLAIN_CSV,
        )
        return target_warehouse

    with stopping_before_commit(targets.ORDERS):
        run_bootstrap(warehouse)
    committed_revisions = {
        table: warehouse.revision(table)
        for table in (archive.USERS, seller_feed.SELLERS)
    }
    resumed_warehouse = run_bootstrap(reopen_warehouse(warehouse))
    assert {
        table: resumed_warehouse.revision(table) for table in committed_revisions
    } == committed_revisions
    assert collect_tables(resumed_warehouse) == collect_tables(
        run_bootstrap(Warehouse.scratch(spark))
    )
    assert not run_log.get_pending_runs(
        resumed_warehouse, make_live_sources(), ALL_RUNS
    )

    archived_version = (
        resumed_warehouse.read(targets.PRODUCTS).filter("price = 70").first()
    )
    assert (archived_version.record_start, archived_version.record_end) == (
        at("08-24"),
        at("09-01 13:00"),
    )


def test_bootstrap_row_counts_include_archived_and_live_rows(spark, sample_folder):
    def count_rows(query_name: str) -> int:
        return run_sql(
            sample_folder,
            expand_subqueries(f"SELECT count(*) FROM {{{{{query_name}}}}}"),
        )[1][0][0]

    report_rows = warehouse_bootstrap(spark, sample_folder).collect()
    row_counts = {
        f"{layer}/{name}": row_count for layer, name, row_count in report_rows
    }
    assert set(row_counts) == {table.name for table in bootstrap.TABLES}
    assert row_counts["source/order_items"] == count_rows("import_order_items")
    assert row_counts["target/orders"] == count_rows(
        "archive_to_target_orders"
    ) + count_rows("daily_load_orders")
    assert row_counts["target/sellers"] == count_rows("seller_feed_load")
