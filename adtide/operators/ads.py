"""Ads operators: accounts, landed result pages, flattening and mapping.

Landed Ads exports are nested result rows, one per element of a page's
``results``, with every leaf as text.  Loading a warehouse table means:
keep the rows of one report for active accounts, drop pages that landed
twice, keep the report's trailing date window, flatten the nested record to
``parent__leaf`` text columns and apply the table's declared mapping.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.functions.demographics import decode_label
from adtide.functions.parsing import blank_to_null, cast_text, to_date, to_long
from adtide.operators.facts import lookback_bounds

# Account states whose data is no longer unloaded.
INACTIVE_STATUSES = ("CANCELED", "CLOSED", "SUSPENDED")

ADS_DATASET = "Google_Ads"

# Mapping target types, as the warehouse names them, to Spark types.
WAREHOUSE_TYPES = {
    "STRING": "string",
    "INTEGER": "bigint",
    "FLOAT": "double",
    "DATE": "date",
}


@dataclass(frozen=True)
class ReportSpec:
    """One Ads report: its table, trailing window and column mapping.

    ``mapping`` lists ``(source, target, warehouse type)`` in table order;
    sources are flattened ``parent__leaf`` names.  ``decode`` optionally adds
    a decoded demographic column ``(source, target, dimension)``.  Rows without a positive
    ``positive`` column are left out.  Text is stored
    as it is with ``keeps_empty_text``; otherwise empty text is NULL.
    """

    table: str
    days: int
    mapping: tuple[tuple[str, str, str], ...]
    decode: tuple[str, str, str] | None = None
    positive: str | None = None
    keeps_empty_text: bool = False


_IDENTITY = (
    ("customer__descriptiveName", "client_name", "STRING"),
    ("customer__id", "client_id", "STRING"),
    ("campaign__name", "campaign_name", "STRING"),
    ("campaign__id", "campaign_id", "STRING"),
)

_RESOURCE_NAMES = (
    ("adGroup__resourceName", "adGroup__resourceName", "STRING"),
    ("campaign__resourceName", "campaign__resourceName", "STRING"),
    ("customer__resourceName", "customer__resourceName", "STRING"),
)

MAIN_METRIC_DAILY = ReportSpec(
    table="main_metric_daily",
    days=90,
    mapping=_IDENTITY + (
        ("customer__currencyCode", "campaign_currency", "STRING"),
        ("adGroup__name", "ad_group_name", "STRING"),
        ("adGroup__id", "ad_group_id", "STRING"),
        ("segments__date", "date", "DATE"),
        ("metrics__impressions", "impressions", "INTEGER"),
        ("metrics__clicks", "clicks", "INTEGER"),
        ("metrics__averageCpm", "average_cpm", "FLOAT"),
        ("metrics__activeViewImpressions", "active_view_impressions", "INTEGER"),
        ("metrics__videoViews", "video_views", "INTEGER"),
        ("metrics__videoQuartileP25Rate", "video_quartile_25_rate", "FLOAT"),
        ("metrics__videoQuartileP50Rate", "video_quartile_50_rate", "FLOAT"),
        ("metrics__videoQuartileP75Rate", "video_quartile_75_rate", "FLOAT"),
        ("metrics__videoQuartileP100Rate", "video_quartile_100_rate", "FLOAT"),
        ("metrics__conversions", "conversions", "FLOAT"),
        ("metrics__conversionsValue", "conversions_value", "FLOAT"),
        ("metrics__activeViewViewability", "active_view_viewability", "FLOAT"),
        ("metrics__contentRankLostImpressionShare",
         "content_rank_lost_impression_share", "FLOAT"),
        ("metrics__searchRankLostImpressionShare",
         "search_rank_lost_impression_share", "FLOAT"),
    ) + _RESOURCE_NAMES + (
        ("adGroup__status", "ad_group_status", "STRING"),
    ),
)

DEMOGRAPHIC_GENDER = ReportSpec(
    table="demographic_gender",
    days=60,
    mapping=_IDENTITY + (
        ("adGroup__name", "ad_group_name", "STRING"),
        ("adGroup__id", "ad_group_id", "STRING"),
        ("segments__date", "date", "DATE"),
        ("genderView__resourceName", "genderView__resourceName", "STRING"),
        ("metrics__impressions", "impressions", "INTEGER"),
    ) + _RESOURCE_NAMES,
    decode=("genderView__resourceName", "gender", "gender"),
)

DEMOGRAPHIC_AGE = ReportSpec(
    table="demographic_age",
    days=60,
    mapping=_IDENTITY + (
        ("adGroup__name", "ad_group_name", "STRING"),
        ("adGroup__id", "ad_group_id", "STRING"),
        ("segments__date", "date", "DATE"),
        ("ageRangeView__resourceName", "ageRangeView__resourceName", "STRING"),
        ("metrics__impressions", "impressions", "INTEGER"),
    ) + _RESOURCE_NAMES,
    decode=("ageRangeView__resourceName", "age_range", "age_range"),
)

KEYWORDS_METRIC = ReportSpec(
    table="keywords_metric",
    days=20,
    mapping=(
        ("customer__descriptiveName", "client_name", "STRING"),
        ("customer__id", "client_id", "STRING"),
        ("customer__currencyCode", "currency", "STRING"),
        ("campaign__id", "campaign_id", "STRING"),
        ("adGroup__id", "ad_group_id", "STRING"),
        ("segments__date", "date", "DATE"),
        ("adGroupCriterion__displayName", "keyword", "STRING"),
        ("adGroupCriterion__negative", "negative", "boolean"),
        ("metrics__costMicros", "cost_micros", "INTEGER"),
        ("metrics__impressions", "impressions", "INTEGER"),
        ("metrics__clicks", "clicks", "INTEGER"),
        ("metrics__videoViews", "video_views", "INTEGER"),
        ("metrics__interactions", "interactions", "INTEGER"),
        ("metrics__conversions", "conversions", "FLOAT"),
        ("metrics__allConversions", "all_conversions", "FLOAT"),
    ),
    positive="cost_micros",
    keeps_empty_text=True,
)

# Reports the live Ads job unloads, in order.
LIVE_REPORTS = (MAIN_METRIC_DAILY, DEMOGRAPHIC_GENDER, DEMOGRAPHIC_AGE)


def active_accounts(accounts: DataFrame) -> DataFrame:
    """Client accounts to unload: not managers, not cancelled/closed/suspended."""
    cc = F.col("customerClient")
    keep = (~F.coalesce(cc["manager"], F.lit(False))) & (
        ~F.coalesce(cc["status"].isin(*INACTIVE_STATUSES), F.lit(False)))
    return accounts.filter(keep).select(
        F.regexp_replace(cc["clientCustomer"], "^customers/", "").alias("client_id"),
        cc["descriptiveName"].alias("client_name"),
        cc["currencyCode"].alias("currency"),
        cc["status"].alias("status"))


def flatten_structs(df: DataFrame, sep: str = "__", kept: tuple[str, ...] = ()) -> DataFrame:
    """One text column per struct leaf, named ``parent__leaf``.

    Top-level scalars are dropped, except for those in ``kept``.  Leaves are rendered as text (booleans as
    ``true``/``false``) and a missing leaf, or any leaf of a missing record,
    becomes the empty string, as the vendor's flat export writes it.
    """
    cols: list[Column] = []

    def walk(path: list[str], dtype: T.DataType, col: Column) -> None:
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                walk(path + [field.name], field.dataType, col[field.name])
            return
        if isinstance(dtype, T.StringType):
            text = col
        elif isinstance(dtype, (T.ArrayType, T.MapType)):
            text = F.to_json(col)
        else:
            text = col.cast("string")
        cols.append(F.coalesce(text, F.lit("")).alias(sep.join(path)))

    for field in df.schema.fields:
        if isinstance(field.dataType, T.StructType):
            walk([field.name], field.dataType, F.col(field.name))
    return df.select(*cols, *kept)


def apply_mapping_columns(mapping: Sequence[tuple[str, str, str]],
                          present: Sequence[str] | None = None) -> list[Column]:
    out = []
    for source, target, wtype in mapping:
        if present is not None and source not in present:
            value = F.lit(None).cast("string")
        else:
            value = blank_to_null(F.col(source))
        spark_type = WAREHOUSE_TYPES.get(wtype.upper(), wtype)
        out.append(cast_text(value, spark_type).cast(spark_type).alias(target))
    return out


def apply_mapping(flat: DataFrame, mapping: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Declared source-to-target mapping over flattened text columns.

    Absent sources become NULL, empty text becomes NULL before casting,
    failed casts are NULL, extra columns are dropped and targets come out in
    mapping order.
    """
    return flat.select(*apply_mapping_columns(mapping, flat.columns))


def report_rows(results: DataFrame, report: str) -> DataFrame:
    """Rows of one report, with a page landed twice counted once."""
    return results.filter(F.col("report") == report).dropDuplicates()


def date_window(results: DataFrame, as_of: dt.date | str, days: int) -> DataFrame:
    """Rows whose ``segments.date`` lies in the report's trailing window.

    The text range is pushed into the scan; the parsed-date test is exact.
    """
    first, last = lookback_bounds(as_of, days)
    text = F.col("segments.date")
    day = to_date(text)
    return results.filter(
        (text >= F.lit(first.isoformat())) & (text <= F.lit(last.isoformat()))
        & day.between(F.lit(first), F.lit(last)))


def for_active_accounts(results: DataFrame, accounts: DataFrame) -> DataFrame:
    """Result rows whose queried account is active (a semi join).

    The account list is a dimension; Spark broadcasts it when its measured
    size is under the broadcast threshold and sort-merges otherwise.
    """
    active = active_accounts(accounts).select("client_id")
    return results.join(active, results["customer_id"] == active["client_id"],
                        "left_semi")


def load_report(results: DataFrame, accounts: DataFrame, spec: ReportSpec,
                as_of: dt.date | str, kept: tuple[str, ...] = ()) -> DataFrame:
    """Rows of one Ads warehouse table, typed by the report's mapping.

    ``kept`` names further columns of the results that come along as they are.
    """
    rows = date_window(results.filter(F.col("report") == spec.table), as_of, spec.days)
    rows = for_active_accounts(rows, accounts).dropDuplicates()
    if spec.keeps_empty_text:
        flat = rows.select(*[F.col(source.replace("__", ".")).cast("string").alias(source)
                             for source, _, _ in spec.mapping], *kept)
        cols = [cast_text(source, WAREHOUSE_TYPES.get(kind, kind)).alias(target)
                for source, target, kind in spec.mapping]
    else:
        flat = flatten_structs(rows, kept=kept)
        cols = apply_mapping_columns(spec.mapping, flat.columns)
    if spec.decode is not None:
        source, target, dimension = spec.decode
        cols.append(decode_label(blank_to_null(F.col(source)), dimension).alias(target))
    typed = flat.select(*cols, *kept)
    return typed.filter(F.col(spec.positive) > 0) if spec.positive else typed


def decode_demographics(results: DataFrame) -> DataFrame:
    """Distinct gender and age-range resource names with their labels."""
    gender = results.filter(F.col("report") == "demographic_gender").select(
        F.lit("gender").alias("dimension"),
        F.col("genderView.resourceName").alias("value"))
    age = results.filter(F.col("report") == "demographic_age").select(
        F.lit("age_range").alias("dimension"),
        F.col("ageRangeView.resourceName").alias("value"))
    values = gender.unionByName(age).filter(F.col("value").isNotNull()).distinct()
    label = F.when(F.col("dimension") == "gender", decode_label("value", "gender")) \
        .otherwise(decode_label("value", "age_range"))
    return values.select("dimension", "value", label.alias("label"))


def filter_lookback(results: DataFrame, as_of: dt.date | str, days: int,
                    report: str, extra: Column | None = None) -> DataFrame:
    """Rows of one report in ``[as_of - days, as_of - 1]``, plus an extra test.

    Repeats are kept: this is a filter, not a load.
    """
    rows = date_window(results.filter(F.col("report") == report), as_of, days)
    if extra is not None:
        rows = rows.filter(extra)
    return rows


def keyword_rows(results: DataFrame, as_of: dt.date | str, days: int = 20) -> DataFrame:
    """The keyword report's rows with positive cost, typed."""
    cost = to_long(F.col("metrics.costMicros"))
    rows = filter_lookback(results, as_of, days, "keywords_metric",
                           extra=F.coalesce(cost > 0, F.lit(False)))
    return rows.select(
        "customer_id",
        F.col("adGroup.id").alias("ad_group_id"),
        F.col("adGroupCriterion.displayName").alias("keyword"),
        to_date(F.col("segments.date")).alias("date"),
        cost.alias("cost_micros"))


def scan_ads_pages(results: DataFrame, report: str) -> DataFrame:
    """Result rows of one report across accounts; a re-landed page counts once."""
    rows = report_rows(results, report)
    return rows.select(
        "customer_id", "page_no",
        F.col("adGroup.id").alias("ad_group_id"),
        F.col("segments.date").alias("date"),
        F.col("metrics.impressions").alias("impressions"))


def page_completeness(results: DataFrame) -> DataFrame:
    """Per report and account: pages landed, gaps in page numbers, repeats.

    Exact repeats are found by two independent hashes of the whole row as JSON
    (a 64-bit and a 32-bit one) within each page: names keep a value apart from
    the same value in another column, which hashes of the columns, skipping
    NULLs, would not.  So the shuffle carries the
    page key and 12 bytes instead of whole nested rows; two different rows of
    one page would have to collide in both.
    """
    row = F.to_json(F.struct(*[F.col(c) for c in results.columns]))
    distinct_rows = results.withColumn("_row", row).groupBy(
        "report", "customer_id", "page_no",
        F.xxhash64("_row").alias("_h64"), F.hash("_row").alias("_h32")).agg(
        F.count(F.lit(1)).alias("_copies"))
    per_page = distinct_rows.groupBy("report", "customer_id", "page_no").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    out = per_page.groupBy("report", "customer_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.max("page_no").alias("max_page_no"),
        F.count_if(F.col("page_no") >= 0).alias("_pages_from_zero"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_distinct").cast("bigint").alias("_distinct_rows"))
    return out.select(
        "report", "customer_id", "pages", "max_page_no",
        F.greatest(F.col("max_page_no").cast("bigint") + 1 - F.col("_pages_from_zero"),
                   F.lit(0).cast("bigint")).alias("missing_pages"),
        "rows",
        (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"))


def expand_extracts(accounts: DataFrame, as_of: dt.date | str,
                    specs: Sequence[ReportSpec] = LIVE_REPORTS,
                    dataset: str = ADS_DATASET) -> DataFrame:
    """One extract per active account and report, with its date window.

    The report list is a fixed handful of specs, so each account row is
    expanded in place rather than joined.
    """
    plans = []
    for spec in specs:
        first, last = lookback_bounds(as_of, spec.days)
        plans.append(F.struct(
            F.lit(spec.table).alias("table_name"),
            F.lit(first).alias("date_from"), F.lit(last).alias("date_to")))
    active = active_accounts(accounts)
    return active.select(
        "client_id", F.inline(F.array(*plans))).select(
        "client_id", "table_name", F.lit(dataset).alias("dataset"),
        "date_from", "date_to")


def saved_tokens(ledger: DataFrame, script: str) -> DataFrame:
    """One script's usable resume tokens (neither NULL nor empty)."""
    return ledger.filter(
        (F.col("script") == script) & F.col("token").isNotNull()
        & (F.col("token") != ""))


def resume_extracts(extracts: DataFrame, ledger: DataFrame,
                    script: str = "ads_unloading") -> DataFrame:
    """Which extracts a run must do, and from which page token.

    Without any saved token every extract starts afresh.  With saved tokens
    only the extracts that have one are resumed, from the smallest token
    (byte order); ``CODE`` marks an extract that never started.
    """
    tokens = saved_tokens(ledger, script)
    per_extract = tokens.groupBy(
        F.col("client_id"), F.col("table").alias("table_name"), "dataset").agg(
        F.min("token").alias("token"))
    any_token = tokens.exists()
    joined = extracts.join(per_extract, ["client_id", "table_name", "dataset"], "left")
    kept = joined.filter((~any_token) | F.col("token").isNotNull())
    token = F.when(any_token, F.col("token"))
    mode = F.when(token.isNull() | (token == "CODE"), F.lit("start")) \
        .otherwise(F.lit("resume"))
    return kept.select("client_id", "table_name", token.alias("token"),
                       mode.alias("mode"))


def demographic_share(gender_rows: DataFrame) -> DataFrame:
    """Each decoded gender's share of its campaign's impressions."""
    from pyspark.sql import Window
    per_gender = gender_rows.groupBy("client_id", "campaign_id", "gender").agg(
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"))
    total = F.sum("impressions").over(Window.partitionBy("client_id", "campaign_id"))
    return per_gender.withColumn(
        "share", F.when(total != 0, F.col("impressions") / total))
