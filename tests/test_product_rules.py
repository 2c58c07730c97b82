from decimal import Decimal

from barrelhouse.plans.dimensions import product_dimension

# Catalogue rows made up for the test; the expectations follow the ordered rules.
CASES = [
    ("Diet Cola", "1 L", "Cola", "Bottle 1L", "Bottle", True, "1.000"),
    ("Cola Soda", "2 L", "Cola", "Bottle 2L", "Bottle", False, "2.000"),
    ("Light Beer", "670 cm3", "Beer", "Bottle 670cm3", "Bottle", True, "0.670"),
    ("Red Bull", "Can 330 cm3", "Energy Drinks", "Can 330cm3", "Can", False, "0.330"),
    ("Jugo", "Lata 500 cc", "Juices", "Can 500cm3", "Bottle", False, "0.500"),
    ("Chocolate", "1.5 L", "Cola", "Bottle 1L", "Bottle", False, "1.000"),
    ("Water", "Keg", "Other", "Keg", "Unspecified", False, "0.000"),
    ("Gaseosa Zero", "  Six pack ", "Soda", "Six pack", "Unspecified", True, "0.000"),
]


def test_product_classification(spark):
    rows = [(f"P{i}", detail, package, "brand") for i, (detail, package, *_rest) in enumerate(CASES)]
    catalog = spark.createDataFrame(rows + [(None, "x", "1 L", "b"), ("  ", "y", "1 L", "b")],
                                    "product_id string, detail string, package string, brand string")
    dim = {r.product_id: r for r in product_dimension(catalog).collect()}
    assert len(dim) == len(CASES)
    keys = [r.product_key for r in dim.values()]
    assert sorted(keys) == list(range(1, len(CASES) + 1))
    for i, (_d, _p, category, presentation, container, diet, litres) in enumerate(CASES):
        r = dim[f"P{i}"]
        assert (r.category, r.presentation, r.container, r.is_diet, r.capacity_litres) == \
            (category, presentation, container, diet, Decimal(litres)), r
