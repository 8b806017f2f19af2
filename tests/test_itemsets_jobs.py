import pytest

from quarry.plans import baskets
from tests.oracle import assert_same

CASES = [
    (baskets.frequent_items, baskets.FREQUENT_ITEMS_SQL),
    (baskets.frequent_basket_itemsets, baskets.FREQUENT_BASKET_ITEMSETS_SQL),
    (baskets.basket_association_rules, baskets.BASKET_ASSOCIATION_RULES_SQL),
    (baskets.apriori_itemsets_max3, baskets.APRIORI_ITEMSETS_MAX3_SQL),
    (baskets.candidate_triples, baskets.CANDIDATE_TRIPLES_SQL),
    (baskets.son_month_candidates, baskets.SON_MONTH_CANDIDATES_SQL),
    (baskets.frequent_pair_support, baskets.FREQUENT_PAIR_SUPPORT_SQL),
    (baskets.frequent_itemsets_per_store, baskets.FREQUENT_ITEMSETS_PER_STORE_SQL),
    (baskets.brand_itemsets, baskets.BRAND_ITEMSETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)
