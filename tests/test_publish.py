from contextlib import closing
from datetime import date
from decimal import Decimal

from stallbook.operators.frames import to_ddl
from stallbook.warehouse import tables as t
from stallbook.warehouse.database import SqliteConnectionFactory
from stallbook.warehouse.publish import MYSQL, SQLITE, publish
from tests.builders import parse_utc
from tests.helpers import override_spark_conf, collect_sorted_tuples


class StubTableReader:
    def __init__(self, spark, **rows):
        self.spark, self.rows = spark, rows

    def read(self, table):
        if table.name not in self.rows:
            return table.empty(self.spark)
        rows = [{"tenant": "a/b", **row} for row in self.rows[table.name]]
        return self.spark.createDataFrame(rows, to_ddl(table.stored_columns))


def test_publish_upserts_per_tenant_and_deletes_only_restated_rows(spark, tmp_path):
    connect = SqliteConnectionFactory(str(tmp_path))

    def query(tenant, statement):
        with closing(connect(tenant)) as connection:
            return connection.execute(statement).fetchall()

    def make_fee(order_id, category):
        return {"order_id": order_id, "category": category, "amount": Decimal("1.25")}

    def make_ad_cost(day, campaign_id):
        return {
            "channel_id": 1,
            "metric_date": date(2026, 1, day),
            "campaign_id": campaign_id,
        }

    paid_order = {
        "order_id": "1",
        "status": "paid",
        "created_at": parse_utc("2026-01-10T10:00:00.25"),
    }
    initial_reader = StubTableReader(
        spark,
        fact_order=[
            paid_order,
            dict(paid_order, order_id="2"),
            dict(paid_order, tenant="other"),
        ],
        fact_fee=[make_fee("1", "FRETE"), make_fee("1", "TAX"), make_fee("2", "TAX")],
        fact_ad_cost=[make_ad_cost(1, "CONSOLIDADO"), make_ad_cost(2, "CONSOLIDADO")],
    )
    updated_reader = StubTableReader(
        spark,
        fact_order=[dict(paid_order, status=None)],
        fact_fee=[make_fee("1", "FRETE")],
        fact_ad_cost=[make_ad_cost(2, "007")],
    )
    assert publish(initial_reader, connect, SQLITE, connections=3).count() == 2 * len(
        t.STAR_SCHEMA
    )
    counts_df = publish(updated_reader, connect, SQLITE, connections=3).where(
        "row_count > 0"
    )

    assert collect_sorted_tuples(counts_df) == [
        ("a/b", name, 2) for name in ("fact_ad_cost", "fact_fee", "fact_order")
    ]
    assert query(
        "a/b", "SELECT order_id, status, created_at FROM fact_order ORDER BY 1"
    ) == [
        ("1", None, "2026-01-10 10:00:00.25"),
        ("2", "paid", "2026-01-10 10:00:00.25"),
    ]
    assert query(
        "a/b", "SELECT order_id, category, amount FROM fact_fee ORDER BY 1"
    ) == [
        ("1", "FRETE", 1.25),
        ("2", "TAX", 1.25),
    ]
    assert query(
        "a/b", "SELECT metric_date, campaign_id FROM fact_ad_cost ORDER BY 1"
    ) == [
        ("2026-01-01", "CONSOLIDADO"),
        ("2026-01-02", "007"),
    ]
    assert query("other", "SELECT status FROM fact_order") == [("paid",)]


def test_mysql_statements():
    assert MYSQL.upsert(t.DIM_CHANNEL) == (
        "INSERT INTO dim_channel (channel_id, channel_name, publication) VALUES (%s, %s, %s) "
        "ON DUPLICATE KEY UPDATE channel_name = VALUES(channel_name), "
        "publication = VALUES(publication)"
    )
    assert "order_id VARCHAR(255) COLLATE utf8mb4_0900_bin" in MYSQL.create(
        t.FACT_ORDER
    )


def test_small_tenant_database_is_created_and_loaded_in_one_commit(spark, tmp_path):
    orders = [
        {"tenant": tenant, "order_id": f"{n}"} for tenant in "ab" for n in range(25)
    ]
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        counts_df = publish(
            StubTableReader(spark, fact_order=orders),
            SqliteConnectionFactory(str(tmp_path)),
            SQLITE,
            connections=1,
        )
    assert collect_sorted_tuples(counts_df.where("row_count > 0")) == [
        ("a", "fact_order", 25),
        ("b", "fact_order", 25),
    ]
    # SQLite header bytes 24-27 hold the file change counter: the number of commits that modified the file.
    assert [
        int.from_bytes(path.read_bytes()[24:28]) for path in tmp_path.glob("*.sqlite")
    ] == [1, 1]
