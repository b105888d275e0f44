"""Properties of merges and the feed over generated small catalogs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitrina.operators import feed, reports
from vitrina.operators.audit import constraint_audit
from vitrina.schemas import CATEGORY, PAGE, PRODUCT, SIZE

NOW = dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2026, 6, 16, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

labels = st.sampled_from(["S", "M", "L", "XL", "", "42", '9"'])


@st.composite
def catalogs(draw):
    n_cat = draw(st.integers(1, 3))
    pages, products, sizes = [], [], []
    for pid in range(1, draw(st.integers(1, 8)) + 1):
        cat = draw(st.integers(1, n_cat + 1))  # n_cat + 1 is an unknown category
        pages.append((pid, f"u{pid % 4}", NOW, None, draw(st.booleans()), cat, 0))
        if draw(st.booleans()):
            prod = 100 + pid
            price = draw(st.sampled_from(["64.90€", "3499.50руб.", "$1", "", "1.2.3€"]))
            products.append((prod, pid, f"u{pid % 4}", "n", "", "", "", "", "f", "m",
                             f"name {pid}", price, draw(st.booleans()), 0, NOW, None))
            for value in draw(st.lists(labels, unique=True, max_size=4)):
                sizes.append((len(sizes) + 1, prod, draw(st.booleans()), value))
    categories = [(c, f"c{c}", NOW, None, False, 0, "", 0, 1) for c in range(1, n_cat + 1)]
    return categories, pages, products, sizes


def _frames(spark, data):
    categories, pages, products, sizes = data
    return (spark.createDataFrame(categories, CATEGORY), spark.createDataFrame(pages, PAGE),
            spark.createDataFrame(products, PRODUCT), spark.createDataFrame(sizes, SIZE))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(data=catalogs())
def test_feed_size_formula_and_progress_bounds(spark, data):
    category, page, product, size = _frames(spark, data)
    rows = feed.shop_feed(category, page, product, size).count()
    known = {c[0] for c in data[0]}
    page_cat = {p[0]: p[5] for p in data[1]}
    expected = 3 * len(known)
    for prod in data[2]:
        if page_cat.get(prod[1]) in known:
            n = sum(1 for s in data[3] if s[1] == prod[0])
            expected += 2 + max(1, n)
    assert rows == expected
    for r in reports.category_progress(page, product).collect():
        assert 0 <= r.done <= r.total
    audit = {(r.table_name, r.rule): r.violations for r in
             constraint_audit({"category": category, "page": page, "product": product,
                               "size": size}).collect()}
    assert len(audit) == 18 and audit[("size", "primary_key")] == 0
