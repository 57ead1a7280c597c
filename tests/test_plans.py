import pytest
from pyspark.sql import functions as F

from dataward.operators.governance import hash_credentials
from dataward.plans import customers, governance, library, retail, statements, trips
from dataward.sources.tables import read_table
from tests.oracle import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython")

NATIVE_ONLY = [
    trips.trip_range_average,
    trips.trip_duration_quantiles,
    customers.customer_golden_records,
    customers.customer_production_profile,
    customers.customer_batch_summary,
    customers.clean_customer_names,
    customers.clean_customer_emails,
    customers.parse_customer_dates,
    governance.access_audit,
    governance.tenant_visible_lines,
    governance.invoice_lookup,
    library.book_state_at,
    statements.top_statements,
    retail.card_masking,
]


@pytest.mark.parametrize("fn", NATIVE_ONLY, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf001, fn):
    plan = plan_text(fn(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_only_credential_hashing_uses_python(spark, sf001):
    known = retail.normalize_customers(read_table(spark, sf001, "retail_feed", ["customer_id", "country"]))
    assert "ArrowEvalPython" not in plan_text(known)
    assert "ArrowEvalPython" in plan_text(hash_credentials(known, F.lit("made up for the test"), "hash"))


def test_tenant_filter_reaches_scan(spark, sf001):
    plan = plan_text(governance.tenant_invoice_view(spark, sf001))
    assert "EqualTo(customer_id,10000005)" in plan
    assert "ReadSchema: struct<invoice_no:string,quantity:int,customer_id:int>" in plan


@pytest.mark.parametrize(
    "fn", [customers.customer_golden_records, customers.customer_production_profile], ids=lambda f: f.__name__
)
def test_deduplication_never_windows_over_the_id(spark, sf001, fn):
    plan = plan_text(fn(spark, sf001))
    assert "Window" not in plan and "HashAggregate" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(trips.trip_range_average(spark, sf001))
    assert "ReadSchema: struct<pickup_datetime:timestamp_ntz,passenger_count:int,trip_duration:int>" in plan


def _ancestors(tree: str, marker: str) -> list[str]:
    """Operator names on the path from the line containing ``marker`` up to the root."""
    lines = tree.split("\n")
    idx = next(i for i, line in enumerate(lines) if marker in line)
    depth = len(lines[idx]) - len(lines[idx].lstrip(" :|+-"))
    names = []
    for line in reversed(lines[:idx]):
        d = len(line) - len(line.lstrip(" :|+-"))
        if d < depth:
            names.append(line.strip(" :|+-").split(" (")[0])
            depth = d
    return names


def test_upsert_reads_the_bucketed_table_without_a_shuffle(spark, sf001):
    from dataward.operators.keys import upsert
    from dataward.session import new_run_dir

    staging = read_table(spark, sf001, "customer_staging")
    loader = customers.CustomerLoader(spark, new_run_dir(spark, "plan_upsert"))
    loader.load(staging, [1])
    batch = customers.classify(staging.where("batch_id = 2")).where("is_winner")
    winners = customers.cleanse(batch).repartition(loader.buckets, "customer_id")
    tree = plan_text(upsert(loader.table.read(), winners, ["customer_id"])).split("\n\n")[0]
    path = _ancestors(tree, "Scan parquet spark_catalog")
    join = next(i for i, name in enumerate(path) if "Join LeftAnti" in name)
    assert "Exchange" not in path[:join]
