from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from quayside.plans import archive
from quayside.plans.archive_files import USERS_FILE
from quayside.sources.database import Database, create_embedded_db_url
from tests.helpers import (
    at,
    bag,
    collect_tables,
    day,
    reopen_warehouse,
    stopping_before_commit,
)
from tests.small_shop import PLAIN_CSV


def test_every_row_is_loaded_or_quarantined(warehouse, archive_folder, any_size):
    archive.import_archive(warehouse, archive_folder, layout=PLAIN_CSV)

    assert bag(warehouse.read(archive.USERS)) == bag(
        [
            (1, date(1985, 3, 5), "female", day("08-24"), at("08-24")),
            (2, None, None, None, None),
            (3, date(2068, 1, 1), None, day("08-24"), at("08-24")),
        ]
    )
    assert bag(warehouse.read(USERS_FILE.quarantine)) == bag(
        [
            (3, 3, "1/1/69", "male", "duplicate_id"),
            (4, 0, "1/1/90", "male", "bad_id"),
            (5, 4, "31/4/90", "male", "unreadable"),
        ]
    )
    items_df = warehouse.read(archive.ORDER_ITEMS).drop("creation_time")
    assert bag(items_df) == bag([(1, 2, 1), (1, 1, 3), (3, 1, 300), (3, 2, None)])
    assert bag(archive.report_row_counts(warehouse)) == bag(
        [
            ("users", 3, 1, 3),
            ("products", 2, 0, 1),
            ("orders", 3, 1, 0),
            ("order_items", 4, 0, 1),
            ("user_actions", 2, 0, 1),
        ]
    )


def test_import_is_atomic_and_idempotent(warehouse, archive_folder):
    with stopping_before_commit(archive.USER_ACTIONS):
        archive.import_archive(warehouse, archive_folder, layout=PLAIN_CSV)
    assert collect_tables(warehouse) == {}
    with pytest.raises(RuntimeError, match="not been imported"):
        archive.read_imported_tables(reopen_warehouse(warehouse))

    archive.import_archive(
        reopen_warehouse(warehouse), archive_folder, layout=PLAIN_CSV
    )
    initial_tables = collect_tables(warehouse)
    archive.import_archive(
        reopen_warehouse(warehouse), archive_folder, layout=PLAIN_CSV
    )
    assert collect_tables(warehouse) == initial_tables
    assert initial_tables[archive.USERS.name].total() == 3


def test_one_malformed_file_fails_entire_import(warehouse, archive_folder):
    Path(archive_folder, "user_actions.csv").write_text(
        "not,the,right,header\n1,2,3,4\n"
    )
    with pytest.raises(Exception, match="user_actions.csv"):
        archive.import_archive(warehouse, archive_folder, layout=PLAIN_CSV)
    assert collect_tables(warehouse) == {}


def test_ids_too_sparse_to_fill_are_logged_and_leave_orphans(
    warehouse, archive_folder, caplog
):
    Path(archive_folder, "users.csv").write_text(
        "user_id,birth_date,gender\n1,,\n9999999999,,\n"
    )
    tables = [archive.USERS, archive.USER_ACTIONS]
    archive.import_archive(warehouse, archive_folder, tables, PLAIN_CSV)
    assert "users.csv are too sparse" in caplog.text
    assert [warehouse.read(table).count() for table in tables] == [2, 1]


def test_copy_to_database_is_idempotent(spark, warehouse, archive_folder):
    database = Database(spark, create_embedded_db_url(spark), connections=2)
    archive.import_archive(warehouse, archive_folder, layout=PLAIN_CSV)
    for _ in range(2):
        archive.copy_to_database(warehouse, database)
    for name, df in archive.read_imported_tables(warehouse).items():
        assert bag(database.read(name, df.columns[-1])) == bag(df)
