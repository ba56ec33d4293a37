"""Each job against its reference SQL, on the sf0.01 tables."""

import pytest

from tests.compare import assert_same
from vitrina.plans import listings, listings_sql
from vitrina.plans import cards, cards_sql, catalog, catalog_sql, pages, products, products_sql, rentals, rentals_sql

CASES = {
    "clean_products": (products.clean_products_from, products_sql.CLEAN_PRODUCTS),
    "row_funnel": (products.run_row_funnel, products_sql.ROW_FUNNEL),
    "count_by_shop": (products.run_count_by_shop, products_sql.COUNT_BY_SHOP),
    "parse_rating": (products.run_parse_rating, products_sql.PARSE_RATING),
    "list_price_outliers": (products.run_list_price_outliers, products_sql.LIST_PRICE_OUTLIERS),
    "missing_profile": (products.run_missing_profile, products_sql.MISSING_PROFILE),
    "describe_numeric": (products.run_describe_numeric, products_sql.DESCRIBE_NUMERIC),
    "brand_profile": (products.run_brand_profile, products_sql.BRAND_PROFILE),
    "brand_average_sql": (products.run_brand_average_sql, products_sql.BRAND_AVERAGE_SQL),
    "brand_specialty_sql": (products.run_brand_specialty_sql, products_sql.BRAND_SPECIALTY_SQL),
    "duplicate_summary": (products.run_duplicate_summary, products_sql.DUPLICATE_SUMMARY),
    "category_codes": (products.run_category_codes, products_sql.CATEGORY_CODES),
    "feature_histograms": (products.run_feature_histograms, products_sql.FEATURE_HISTOGRAMS),
    "density_curve": (products.run_density_curve, products_sql.DENSITY_CURVE),
    "normalize_products": (products.run_normalize_products, products_sql.NORMALIZE_PRODUCTS),
    "unit_price_by_brand": (products.run_unit_price_by_brand, products_sql.UNIT_PRICE_BY_BRAND),
    "sample_products": (products.run_sample_products, products_sql.SAMPLE_PRODUCTS),
    "split_products": (products.run_split_products, products_sql.SPLIT_PRODUCTS),
    "shop_price_box_stats": (products.run_shop_price_box_stats, products_sql.SHOP_PRICE_BOX_STATS),
    "load_catalog_items": (catalog.run_load_catalog_items, catalog_sql.LOAD_CATALOG_ITEMS),
    "category_summary": (catalog.run_category_summary, catalog_sql.CATEGORY_SUMMARY),
    "laptop_brand_ranking": (catalog.run_laptop_brand_ranking, catalog_sql.LAPTOP_BRAND_RANKING),
    "clothes_brand_ranking": (catalog.run_clothes_brand_ranking, catalog_sql.CLOTHES_BRAND_RANKING),
    "top_priced_items": (catalog.run_top_priced_items, catalog_sql.TOP_PRICED_ITEMS),
    "source_coverage": (rentals.run_source_coverage, rentals_sql.SOURCE_COVERAGE),
    "consolidate_listings": (rentals.run_consolidate_listings, rentals_sql.CONSOLIDATE_LISTINGS),
    "export_rentals_csv": (rentals.run_export_rentals_csv, rentals_sql.EXPORT_RENTALS_CSV),
    "duplicate_listing_conflicts": (rentals.run_duplicate_listing_conflicts, rentals_sql.DUPLICATE_LISTING_CONFLICTS),
    "amenity_impact_consolidated": (rentals.run_amenity_impact_consolidated, rentals_sql.AMENITY_IMPACT_CONSOLIDATED),
    "rental_price_report": (rentals.run_rental_price_report, rentals_sql.RENTAL_PRICE_REPORT),
    "listing_price_changes": (listings.run_listing_price_changes, listings_sql.LISTING_PRICE_CHANGES),
    "listing_value_check": (listings.run_listing_value_check, listings_sql.LISTING_VALUE_CHECK),
    "attribute_rent_report": (listings.run_attribute_rent_report, listings_sql.ATTRIBUTE_RENT_REPORT),
    "canonical_links": (cards.run_canonical_links, cards_sql.CANONICAL_LINKS),
    "require_fields": (cards.run_require_fields, cards_sql.REQUIRE_FIELDS),
    "rental_price_parsing": (cards.run_rental_price_parsing, cards_sql.RENTAL_PRICE_PARSING),
    "misread_card_prices": (cards.run_misread_card_prices, cards_sql.MISREAD_CARD_PRICES),
    "card_attributes": (cards.run_card_attributes, cards_sql.CARD_ATTRIBUTES),
    "take_quota": (cards.run_take_quota, cards_sql.TAKE_QUOTA),
    "take_tail": (cards.run_take_tail, cards_sql.TAKE_TAIL),
    "pivot_spec_rows": (cards.run_pivot_spec_rows, cards_sql.PIVOT_SPEC_ROWS),
    "plan_page_urls": (cards.run_plan_page_urls, cards_sql.PLAN_PAGE_URLS),
    "flag_blocked_pages": (pages.run_flag_blocked_pages, cards_sql.FLAG_BLOCKED_PAGES),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    run, sql = CASES[name]
    n = assert_same(run(spark, sf001), sf001, sql)
    assert n > 0


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    run, sql = CASES[name]
    assert_same(run(spark, odd_dir), odd_dir, sql)


def test_approx_distinct_within_bound(spark, sf001):
    from tests.compare import duck
    _, exact = duck(sf001, products_sql.APPROX_DISTINCT_SKUS_EXACT)
    got = {(r.tienda, r.mes): (r.filas, r.skus_aprox) for r in products.run_approx_distinct_skus(spark, sf001).collect()}
    assert len(got) == len(exact)
    for tienda, mes, filas, skus in exact:
        f, approx = got[(tienda, mes)]
        assert f == filas
        assert abs(approx - skus) <= max(0.05 * skus, 2)
