from stayfold.operators.history import as_current_versions
from stayfold.plans.incremental import DeliveryLoader, warehouse_incremental_run
from stayfold.sources import tables
from stayfold.warehouse import gold
from stayfold.warehouse.catalog import SILVER_TABLES, Warehouse
from tests.marketplace import EdgeCaseMarketplace, at, write_inputs
from tests.support import ExpectedResults, assert_same_rows, stopping_at, values


def test_large_wide_table_is_derived_from_silver_and_recovers_from_interruption(
    spark, tmp_path, configure, monkeypatch
):
    configure(tables.REWRITE_BYTES_SETTING, 0)
    data_dir = write_inputs(tmp_path, **EdgeCaseMarketplace(3).tables(bookings=200))
    loader = DeliveryLoader(spark, data_dir, data_dir)
    loader.run_delivery(loader.deliveries()[0])
    monkeypatch.delattr(DeliveryLoader, "wide_changes")
    with stopping_at("dim_listings", 2):
        warehouse_incremental_run(spark, data_dir, data_dir)

    expected = ExpectedResults(data_dir)
    warehouse = Warehouse(spark, data_dir)
    expected.check(
        "warehouse_incremental_run",
        warehouse_incremental_run(spark, data_dir, data_dir),
    )
    expected.check("gold_facts", warehouse["gold_facts"].read())
    rebuilt = gold.build_one_big_table(
        *(warehouse[name].read() for name in SILVER_TABLES)
    )
    assert_same_rows(warehouse["gold_obt"].read(), rebuilt)
    for name in ("dim_bookings", "dim_listings", "dim_hosts"):
        expected.check(f"{name}_snapshot", warehouse[name].read())


def test_merge_on_read_joins_pending_upserts_only_to_candidate_rows(
    spark, tmp_path, configure, monkeypatch
):
    configure(tables.REWRITE_BYTES_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    table = tables.Table(spark, str(tmp_path), ["key"])
    joined_row_counts = []
    for step, num_rows in enumerate([50_000, 10]):
        df = spark.range(num_rows).selectExpr(
            "hash(id) + nullif(id, 0) AS key", f"{step} AS step"
        )
        table.upsert(df, step)

    def spy_replace_by_key(stored, *args, original=tables.replace_by_key):
        joined_row_counts.append(stored.count())
        return original(stored, *args)

    monkeypatch.setattr(tables, "replace_by_key", spy_replace_by_key)
    assert dict(table.read().groupBy("step").count().collect()) == {0: 49_990, 1: 10}
    assert joined_row_counts == [10]


def test_facts_use_dimension_versions_when_wide_table_differs(spark):
    may = "TIMESTAMP_NTZ '2024-05-01'"
    june = "TIMESTAMP_NTZ '2024-06-01'"
    wide = spark.range(3).selectExpr(
        *(f"id AS {name}" for name in gold.FACT_COLUMNS),
        f"{june} AS listing_created_at",
        f"{june} AS host_created_at",
    )
    listings = spark.range(3).selectExpr(
        "id listing_id", f"if(id = 1, NULL, {june}) valid_from"
    )
    hosts = spark.range(3).selectExpr(
        "id host_id", f"if(id = 2, {may}, {june}) valid_from"
    )
    facts = gold.build_booking_facts(
        wide, as_current_versions(listings), as_current_versions(hosts)
    )
    assert values(facts, "booking_id", "listing_valid_from", "host_valid_from") == [
        (0, at("2024-06-01"), at("2024-06-01")),
        (1, None, at("2024-06-01")),
        (2, at("2024-06-01"), at("2024-05-01")),
    ]
