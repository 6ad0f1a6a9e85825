"""Every query with an exactly stated result, compared with DuckDB SQL."""

from __future__ import annotations

import pytest

from deedlink.plans import (
    addresses,
    catalog,
    comparables,
    feed,
    linking,
    market,
    matching,
    register,
    repairs,
    staging,
    warehouse,
)
from deedlink.streaming import late_certificates, updates as streaming
from helpers import assert_matches_sql

CASES = [
    ("property_register", register.property_register_job, register.PROPERTY_REGISTER_SQL),
    ("sale_version_history", register.sale_version_history_job, register.SALE_VERSION_HISTORY_SQL),
    ("rematch_new_certificates", register.rematch_new_certificates_job, register.REMATCH_NEW_CERTIFICATES_SQL),
    ("enrich_sales", linking.enrich_sales_job, linking.ENRICHED_SALES_SQL),
    ("enrich_sales_compat", linking.enrich_sales_compat_job, linking.ENRICHED_SALES_COMPAT_SQL),
    ("address_area_lookup", linking.address_area_lookup_job, linking.AREA_LOOKUP_SQL),
    ("sale_address_keys", linking.sale_address_keys_job, linking.SALE_ADDRESS_KEYS_SQL),
    ("certificate_address_keys", linking.certificate_address_keys_job, linking.CERTIFICATE_ADDRESS_KEYS_SQL),
    ("certificate_areas", linking.certificate_areas_job, linking.CERTIFICATE_AREAS_SQL),
    ("stage_sales", staging.stage_sales_job, linking.STAGED_SALES_SQL),
    ("stage_certificates", staging.stage_certificates_job, linking.STAGED_CERTIFICATES_SQL),
    ("match_counts", matching.match_counts_job, matching.MATCH_COUNTS_SQL),
    ("match_rate", matching.match_rate_job, matching.MATCH_RATE_SQL),
    ("match_rate_by_district", matching.match_rate_by_district_job, matching.MATCH_RATE_BY_DISTRICT_SQL),
    ("match_rate_by_year", matching.match_rate_by_year_job, matching.MATCH_RATE_BY_YEAR_SQL),
    ("unmatched_sales", matching.unmatched_sales_job, matching.UNMATCHED_SALES_SQL),
    ("unmatched_sample_fraction", matching.unmatched_sample_fraction_job,
     matching.UNMATCHED_SAMPLE_FRACTION_SQL),
    ("inspect_unmatched", matching.inspect_unmatched_job, matching.INSPECT_UNMATCHED_SQL),
    ("nearest_certificate_key", matching.nearest_certificate_key_job, matching.NEAREST_CERTIFICATE_KEY_SQL),
    ("second_pass_match", matching.second_pass_match_job, matching.SECOND_PASS_MATCH_SQL),
    ("asof_certificate_area", matching.asof_certificate_area_job, matching.ASOF_CERTIFICATE_AREA_SQL),
    ("address_key_collisions", matching.address_key_collisions_job, matching.ADDRESS_KEY_COLLISIONS_SQL),
    ("certificate_area_conflicts", matching.certificate_area_conflicts_job,
     matching.CERTIFICATE_AREA_CONFLICTS_SQL),
    ("certificates_for_address", matching.certificates_for_address_job, matching.CERTIFICATES_FOR_ADDRESS_SQL),
    ("postcode_sales_snapshot", matching.postcode_sales_snapshot_job, matching.POSTCODE_SALES_SNAPSHOT_SQL),
    ("postcode_certificate_snapshot", matching.postcode_certificate_snapshot_job,
     matching.POSTCODE_CERTIFICATE_SNAPSHOT_SQL),
    ("parse_update_lines", feed.parse_update_lines_job, feed.PARSED_UPDATES_SQL),
    ("quarantine_update_lines", feed.quarantine_update_lines_job, feed.QUARANTINED_UPDATES_SQL),
    ("validate_sales", feed.validate_sales_job, feed.VALIDATE_SALES_SQL),
    ("dedupe_sales_rows", feed.dedupe_sales_rows_job, feed.DEDUPED_SALES_SQL),
    ("current_sales", feed.current_sales_job, feed.CURRENT_SALES_SQL),
    ("conflicting_transaction_ids", feed.conflicting_transaction_ids_job, feed.CONFLICTING_TRANSACTION_IDS_SQL),
    ("update_status_counts", feed.update_status_counts_job, feed.UPDATE_STATUS_COUNTS_SQL),
    ("update_lateness", feed.update_lateness_job, feed.UPDATE_LATENESS_SQL),
    ("stage_monthly_sales", feed.stage_monthly_sales_job, feed.STAGE_MONTHLY_SALES_SQL),
    ("price_trends_by_district", market.price_trends_by_district_job, market.PRICE_TRENDS_BY_DISTRICT_SQL),
    ("price_per_area_by_district", market.price_per_area_by_district_job,
     market.PRICE_PER_AREA_BY_DISTRICT_SQL),
    ("repeat_sales", market.repeat_sales_job, market.REPEAT_SALES_SQL),
    ("sales_volume_by_month", market.sales_volume_by_month_job, market.SALES_VOLUME_BY_MONTH_SQL),
    ("preview_sales", market.preview_sales_job, market.PREVIEW_SALES_SQL),
    ("manifest_files", catalog.manifest_files_job, catalog.MANIFEST_FILES_SQL),
    ("select_archives", catalog.select_archives_job, catalog.SELECT_ARCHIVES_SQL),
    ("certificate_columns_by_file", catalog.certificate_columns_by_file_job,
     catalog.CERTIFICATE_COLUMNS_BY_FILE_SQL),
    ("missing_required_columns", catalog.missing_required_columns_job, catalog.MISSING_REQUIRED_COLUMNS_SQL),
    ("schema_presence", catalog.schema_presence_job, catalog.SCHEMA_PRESENCE_SQL),
    ("certificate_column_union", catalog.certificate_column_union_job, catalog.CERTIFICATE_COLUMN_UNION_SQL),
    ("list_objects", catalog.list_objects_job, catalog.LIST_OBJECTS_SQL),
    ("discover_datasets", catalog.discover_datasets_job, catalog.DISCOVER_DATASETS_SQL),
    ("staged_object_summary", catalog.staged_object_summary_job, catalog.STAGED_OBJECT_SUMMARY_SQL),
    ("certificate_counts_by_dataset", catalog.certificate_counts_by_dataset_job,
     catalog.CERTIFICATE_COUNTS_BY_DATASET_SQL),
    ("authority_coverage", catalog.authority_coverage_job, catalog.AUTHORITY_COVERAGE_SQL),
    ("complete_certificates", catalog.complete_certificates_job, catalog.COMPLETE_CERTIFICATES_SQL),
    ("dedupe_certificate_rows", catalog.dedupe_certificate_rows_job, catalog.DEDUPE_CERTIFICATE_ROWS_SQL),
    ("monthly_upsert_enriched", warehouse.monthly_upsert_enriched_job, warehouse.MONTHLY_UPSERT_ENRICHED_SQL),
    ("row_id_bounds", warehouse.row_id_bounds_job, warehouse.ROW_ID_BOUNDS_SQL),
    ("stream_current_sales", streaming.stream_current_sales_job, feed.CURRENT_SALES_SQL),
    ("stream_match_rate", streaming.stream_match_rate_job, streaming.STREAM_MATCH_RATE_SQL),
    ("second_pass_enrich_sales", matching.second_pass_enrich_sales_job, matching.SECOND_PASS_ENRICH_SALES_SQL),
    ("energy_rating_by_district", matching.energy_rating_by_district_job, matching.ENERGY_RATING_BY_DISTRICT_SQL),
    ("certificate_lodgement_volume", catalog.certificate_lodgement_volume_job,
     catalog.CERTIFICATE_LODGEMENT_VOLUME_SQL),
    ("comparable_sales", comparables.comparable_sales_job, comparables.COMPARABLE_SALES_SQL),
    ("match_beyond_postcode", addresses.match_beyond_postcode_job, addresses.MATCH_BEYOND_POSTCODE_SQL),
    ("resolve_properties", addresses.resolve_properties_job, addresses.RESOLVE_PROPERTIES_SQL),
    ("repair_warehouse_table", repairs.repair_warehouse_table_job, repairs.REPAIRED_ROWS_SQL),
    ("stream_late_certificates", late_certificates.stream_late_certificates_job, late_certificates.LATE_CERTIFICATES_SQL),
    ("unmatched_reasons", matching.unmatched_reasons_job, matching.UNMATCHED_REASONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_expected_sql(spark, small_dir, name, job, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name", ["enrich_sales", "inspect_unmatched", "asof_certificate_area",
                                  "repeat_sales", "current_sales", "comparable_sales",
                                  "match_beyond_postcode", "resolve_properties"])
def test_core_queries_on_larger_tables(spark, medium_dir, name):
    job, sql = {c[0]: (c[1], c[2]) for c in CASES}[name]
    assert assert_matches_sql(job(spark, medium_dir), sql, medium_dir) > 0


@pytest.mark.parametrize("job", [warehouse.full_refresh_job, streaming.incremental_refresh_job],
                         ids=["full_refresh", "incremental_refresh"])
def test_loads_hold_enriched_rows_with_distinct_ids(spark, small_dir, job):
    rows = job(spark, small_dir)
    ids = rows.select("__index__").toPandas()["__index__"]
    assert ids.is_unique
    sql = (linking.ENRICHED_SALES_SQL if job is warehouse.full_refresh_job
           else linking.enriched_sql(linking.staged_sales_sql(feed.PARSED_UPDATES_SQL),
                                     linking.STAGED_CERTIFICATES_SQL))
    assert_matches_sql(rows, sql, small_dir, drop=("__index__",))
