"""Test that published tables can be queried by name in SQL and return exactly their current rows."""

from __future__ import annotations

from datetime import date

import pytest

from logloom.cli import main
from logloom.storage.catalog import publish_tables
from logloom.storage.merge import maintain
from logloom.storage.tables import Layout
from tests.compare import get_scan_metric


def day(spark, day_of_month: int, *extra_exprs: str):
    return spark.range(1).selectExpr(
        f"{day_of_month} AS n",
        f"TIMESTAMP '2024-03-0{day_of_month} 23:00:00Z' AS seen",
        *extra_exprs,
    )


def test_published_table_reflects_appends_schema_evolution_and_retention(
    spark, warehouse
):
    table = warehouse.table("visits")
    reader_session = spark.newSession()
    table.append(day(spark, 1).limit(0), layout=Layout("seen"))
    assert publish_tables(reader_session, warehouse.path, "current_logs") == [
        "current_logs.visits"
    ]
    assert (
        reader_session.sql("SELECT n, event_date FROM current_logs.visits").collect()
        == []
    )

    table.append(day(spark, 1).union(day(spark, 2)), layout=Layout("seen"))
    assert reader_session.sql(
        "SELECT n FROM current_logs.visits ORDER BY n"
    ).collect() == [(1,), (2,)]
    table.append(day(spark, 3, "'z' AS zone"), layout=Layout("seen"))
    maintain(table, date(2024, 3, 2))
    result_df = reader_session.sql(
        "SELECT * EXCEPT (seen) FROM current_logs.visits ORDER BY n"
    )
    assert result_df.collect() == [
        (2, None, date(2024, 3, 2)),
        (3, "z", date(2024, 3, 3)),
    ]
    assert (
        get_scan_metric(
            reader_session.sql(
                "SELECT n FROM current_logs.visits WHERE event_date = '2024-03-03'"
            ),
            "numFiles",
        )
        == 1
    )
    assert (
        reader_session.sql("SHOW TBLPROPERTIES current_logs.visits ('primary_time')")
        .first()
        .value
        == "seen"
    )


def test_cli_publishes_from_warehouse_and_drop_database_preserves_data(
    spark, warehouse, capsys
):
    warehouse.table("some_db.t").append(day(spark, 1), layout=Layout("seen"))
    warehouse.table("odd-name").overwrite(day(spark, 2))
    query = "SELECT sum(n) + 40 FROM (TABLE some_db.odd_name UNION ALL SELECT n, seen FROM some_db.t)"
    main(
        [
            "publish",
            "--warehouse",
            warehouse.path,
            "--database",
            "some_db",
            "--sql",
            query,
        ]
    )
    assert "43|" in capsys.readouterr().out
    spark.sql("DROP DATABASE some_db CASCADE")
    assert warehouse.table("some_db.t").read().count() == 1


def test_rejects_name_collisions_and_empty_warehouse(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        publish_tables(spark, warehouse.path)
    for name in ("waf", "logs.waf"):
        warehouse.table(name).append(day(spark, 1))
    with pytest.raises(ValueError, match="share a name"):
        publish_tables(spark, warehouse.path)
