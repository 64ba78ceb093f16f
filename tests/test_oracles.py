"""Each job against its DuckDB twin, on the odd tables and the smallest folder.

The odd tables carry NULLs, repeated rows and repeated keys, so they exercise
every dedup, NULL and tie rule; the twins are independent SQL statements of
what each job returns.
"""

from __future__ import annotations

import pytest

from adtide.operators import attribution, audience, rollups
from adtide.plans import ads, delivery, dv, mail, reconcile, social, spend, warehouse
from compare import assert_same

PAIRS = {
    "ad_group_daily": (delivery.ad_group_daily_job, rollups.AD_GROUP_DAILY_SQL),
    "demographic_daily": (delivery.demographic_daily_job, rollups.DEMOGRAPHIC_DAILY_SQL),
    "insights_rollup": (delivery.insights_rollup_job, rollups.INSIGHTS_ROLLUP_SQL),
    "keyword_report": (delivery.keyword_report_job, rollups.KEYWORD_REPORT_SQL),
    "grouped_report": (delivery.partner_device_report_job, rollups.GROUPED_REPORT_SQL),
    "insights_by_breakdown": (delivery.insights_by_breakdown_job,
                              rollups.INSIGHTS_BY_BREAKDOWN_SQL),
    "video_funnel": (delivery.video_funnel_job, rollups.VIDEO_FUNNEL_SQL),
    "frequency_distribution": (delivery.frequency_distribution_job,
                               rollups.FREQUENCY_DISTRIBUTION_SQL),
    "late_arrivals_report": (delivery.late_arrivals_report_job,
                             rollups.LATE_ARRIVALS_REPORT_SQL),
    "delivery_facts": (warehouse.delivery_facts_load_job, warehouse.DELIVERY_FACTS_SQL),
    "active_accounts": (ads.active_accounts_job, ads.ACTIVE_ACCOUNTS_SQL),
    "flatten_results": (ads.flatten_results_job, ads.FLATTEN_RESULTS_SQL),
    "main_metric_mapping": (ads.main_metric_mapping_job, ads.MAIN_METRIC_MAPPING_SQL),
    "main_metric_load": (ads.main_metric_load_job, ads.MAIN_METRIC_LOAD_SQL),
    "gender_load": (ads.demographic_gender_load_job, ads.DEMOGRAPHIC_GENDER_LOAD_SQL),
    "keywords_load": (ads.keywords_load_job, ads.KEYWORDS_LOAD_SQL),
    "attribution": (delivery.conversion_attribution_job, attribution.CONVERSION_ATTRIBUTION_SQL),
    "audience_overlap": (delivery.audience_overlap_job, audience.AUDIENCE_OVERLAP_SQL),
    "age_load": (ads.demographic_age_load_job, ads.DEMOGRAPHIC_AGE_LOAD_SQL),
    "decode_demographics": (ads.decode_demographics_job, ads.DECODE_DEMOGRAPHICS_SQL),
    "keyword_lookback": (ads.keyword_lookback_job, ads.KEYWORD_LOOKBACK_SQL),
    "scan_pages": (ads.scan_main_metric_pages_job, ads.SCAN_MAIN_METRIC_PAGES_SQL),
    "page_completeness": (ads.page_completeness_job, ads.PAGE_COMPLETENESS_SQL),
    "expand_extracts": (ads.expand_extracts_job, ads.EXPAND_EXTRACTS_SQL),
    "resume_extracts": (ads.resume_extracts_job, ads.RESUME_EXTRACTS_SQL),
    "demographic_batches": (ads.demographic_batches_job,
                            ads.UNION_DEMOGRAPHIC_BATCHES_SQL),
    "demographic_share": (ads.demographic_share_job, ads.DEMOGRAPHIC_SHARE_SQL),
    "write_table": (warehouse.write_table_job, warehouse.WRITE_TABLE_SQL),
    "replace_checkpoints": (warehouse.replace_checkpoints_job,
                            warehouse.REPLACE_CHECKPOINTS_SQL),
    "social_load": (social.social_insights_load_job, social.SOCIAL_INSIGHTS_LOAD_SQL),
    "creative_report": (social.creative_report_job, social.SOCIAL_CREATIVE_REPORT_SQL),
    "first_action_value": (social.first_action_value_job, social.FIRST_ACTION_VALUE_SQL),
    "normalize_actions": (social.normalize_actions_job, social.NORMALIZE_ACTIONS_SQL),
    "extract_assets": (social.extract_assets_job, social.EXTRACT_ASSETS_SQL),
    "coerce_metrics": (social.coerce_metrics_job, social.COERCE_METRICS_SQL),
    "row_key": (social.row_key_job, social.ROW_KEY_SQL),
    "has_cyrillic": (social.has_cyrillic_job, social.HAS_CYRILLIC_SQL),
    "prune_inactive": (social.prune_inactive_job, social.PRUNE_INACTIVE_SQL),
    "scan_insights": (social.scan_insights_job, social.SCAN_INSIGHTS_SQL),
    "scan_history": (social.scan_history_job, social.SCAN_HISTORY_SQL),
    "conform_insights": (social.conform_insights_job, social.CONFORM_INSIGHTS_SQL),
    "infer_numeric": (social.infer_numeric_job, social.INFER_NUMERIC_SQL),
    "upsert_daily": (social.upsert_daily_job, social.UPSERT_DAILY_SQL),
    "history_changes": (social.history_changes_job, social.HISTORY_CHANGES_SQL),
    "placeholder_daily": (social.placeholder_daily_job, social.PLACEHOLDER_DAILY_SQL),
    "plan_campaign_map": (social.plan_campaign_map_job, social.PLAN_CAMPAIGN_MAP_SQL),
    "consumed_threads": (mail.consumed_threads_job, mail.CONSUMED_THREADS_SQL),
    "scan_mailbox": (mail.scan_mailbox_job, mail.SCAN_MAILBOX_SQL),
    "extract_envelope": (mail.extract_envelope_job, mail.EXTRACT_ENVELOPE_SQL),
    "extract_file_stamp": (mail.extract_file_stamp_job, mail.EXTRACT_FILE_STAMP_SQL),
    "validate_envelopes": (mail.validate_envelopes_job, mail.VALIDATE_ENVELOPES_SQL),
    "filter_fresh": (mail.filter_fresh_job, mail.FILTER_FRESH_SQL),
    "route_reports": (mail.route_reports_job, mail.ROUTE_REPORTS_SQL),
    "resolve_targets": (mail.resolve_targets_job, mail.RESOLVE_TARGETS_SQL),
    "tables_to_refresh": (mail.tables_to_refresh_job, mail.TABLES_TO_REFRESH_SQL),
    "attach_payloads": (mail.attach_payloads_job, mail.ATTACH_PAYLOADS_SQL),
    "lookup_first": (mail.lookup_first_job, mail.LOOKUP_FIRST_SQL),
    "rename_by_position": (mail.rename_by_position_job, mail.RENAME_BY_POSITION_SQL),
    "scan_report_files": (dv.scan_report_files_job, dv.SCAN_REPORT_FILES_SQL),
    "cross_vendor": (reconcile.cross_vendor_campaign_daily_job,
                     reconcile.CROSS_VENDOR_CAMPAIGN_DAILY_SQL),
    "vendor_vs_facts": (reconcile.ads_vs_delivery_reconcile_job,
                        reconcile.ADS_VS_DELIVERY_RECONCILE_SQL),
    "load_gaps": (reconcile.load_gaps_job, reconcile.LOAD_GAPS_SQL),
    "plan_pacing": (reconcile.plan_delivery_pacing_job, reconcile.PLAN_DELIVERY_PACING_SQL),
    "account_spend": (spend.account_daily_spend_job, spend.ACCOUNT_DAILY_SPEND_SQL),
    "action_costs": (spend.social_action_costs_job, spend.SOCIAL_ACTION_COSTS_SQL),
    "keyword_variants": (spend.keyword_variants_job, spend.KEYWORD_VARIANTS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql_on_odd_tables(spark, odd, name):
    job, sql = PAIRS[name]
    assert_same(job(spark, odd), odd, sql)


@pytest.mark.parametrize("name", ["ad_group_daily", "insights_rollup", "main_metric_load",
                                  "social_load", "validate_envelopes", "upsert_daily",
                                  "account_spend", "action_costs", "keyword_variants",
                                  "keywords_load", "attribution", "creative_report",
                                  "audience_overlap"])
def test_job_matches_sql_on_smallest_folder(spark, small, name):
    job, sql = PAIRS[name]
    assert_same(job(spark, small), small, sql)
