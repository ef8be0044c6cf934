"""Price-list jobs compared with DuckDB SQL, plus hand-made specialty cases."""

import pytest

from clinicforge.operators import catalog as cat
from clinicforge.plans import catalog
from clinicforge.schemas import TABLE_SCHEMAS
from clinicforge.sources import catalog as src
from tests.conftest import data_root
from tests.helpers import assert_same

CASES = [
    (catalog.load_service_catalog, src.LOAD_SERVICE_CATALOG_SQL),
    (catalog.eligible_services, cat.ELIGIBLE_SERVICES_SQL),
    (catalog.off_catalog_prices, cat.OFF_CATALOG_PRICES_SQL),
    (catalog.search_catalog, cat.SEARCH_CATALOG_SQL),
    (catalog.basket_totals, cat.BASKET_TOTALS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_catalog_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert_same(job(spark, root), sql, root)


def _catalog(spark):
    items = [("Consultations", "ECG recording", 4000, "ECG recording - 4,000 dram"),
             ("Consultations", "Joint review", None, "Joint review K8 - 9,500 / 11,000 dram"),
             ("Consultations", "Therapy talk", 3000, "Therapy talk - 3,000 dram")]
    lab = [("Blood", "Blood panel A0", 6900, "Blood panel A0 - 6,900 dram")]
    return spark.createDataFrame([("general", items), ("lab", lab)], TABLE_SCHEMAS["service_catalog"])


def test_label_price_and_rules(spark):
    items = src.load_service_catalog(_catalog(spark))
    prices = {r["name"]: r["price"] for r in items.collect()}
    assert prices["Joint review"] == 9500
    doctors = spark.createDataFrame(
        [(1, "Card", "Cardiologist ", 1), (2, "Ther", "family therapist", 1), (3, "None", None, 1),
         (4, "Odd", "surgeon", 1)], TABLE_SCHEMAS["doctors"])
    pairs = {(r["doctor"], r["kind"], r["position"]) for r in cat.eligible_services(doctors, items).collect()}
    assert ("Card", "general", 0) in pairs and ("Card", "general", 1) not in pairs
    assert ("Card", "lab", 0) in pairs
    assert ("Ther", "general", 2) in pairs and ("Ther", "general", 0) not in pairs
    assert sum(1 for p in pairs if p[0] == "None") == 4
    assert sum(1 for p in pairs if p[0] == "Odd") == 4
