"""Tests for counting co-purchased products without shuffling every pair."""

from stockcast.operators.baskets import top_copurchased_products
from tests.activity import watch


def make_order_lines_df(spark, baskets):
    rows = [
        (f"SO{n}", 1, product, 1.0)
        for n, basket in enumerate(baskets)
        for product in basket
    ]
    schema = "so string, customer_id bigint, product_id bigint, product_qty double"
    return spark.createDataFrame(rows, schema).coalesce(1)


def shared(pairs_df):
    return {
        (row.product_id, row.companion_id): row.shared_baskets
        for row in pairs_df.collect()
    }


def test_pairs_below_min_support_are_not_shuffled(spark):
    def make_basket(slope, offset):
        return [p for p in range(1000) if (p + slope * (p // 31)) % 31 == offset]

    baskets = [make_basket(slope, offset) for slope in range(3) for offset in range(31)]
    with watch(spark) as activity:
        pair_counts = shared(
            top_copurchased_products(make_order_lines_df(spark, baskets))
        )
    assert pair_counts == {
        pair: 3 for p in range(39) for pair in [(p, p + 961), (p + 961, p)]
    }
    assert max(rows for _, rows in activity.shuffles) <= sum(map(len, baskets))


def test_oversized_baskets_count_toward_min_support(spark):
    baskets = [[1, 2], [3, 4], [3, 4], [5, 6], range(1, 7), [1, 2, 7, 8, 9]]
    pair_counts = shared(
        top_copurchased_products(make_order_lines_df(spark, baskets), tile_size=4)
    )
    assert pair_counts == dict.fromkeys([(1, 2), (2, 1), (3, 4), (4, 3)], 3)
