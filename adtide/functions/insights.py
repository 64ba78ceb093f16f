"""Column helpers for Social insight rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.functions.parsing import to_date, to_double, to_long

# Element type of a typed action list in the warehouse.
ACTION_TYPE = T.StructType([
    T.StructField("action_type", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("PC", T.DoubleType()),
    T.StructField("PV", T.DoubleType()),
])

# Action type given to an action record that arrives without one.
MISSING_ACTION_TYPE = "link_click_null_newage"

# Cyrillic block of Unicode, U+0400..U+04FF.
CYRILLIC_PATTERN = r"[\u0400-\u04FF]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_action_value(c: Column | str) -> Column:
    """The ``value`` of the first element as double, not a sum of elements.

    A NULL or empty array, a NULL first element or value, and text that is
    not a number all give NULL.
    """
    return to_double(F.get(_col(c), 0)["value"])


def first_action_value_or_zero(c: Column | str) -> Column:
    """Like :func:`first_action_value`, with 0 wherever that is NULL."""
    return F.coalesce(first_action_value(c), F.lit(0.0))


def normalize_actions(c: Column | str) -> Column:
    """Typed action records with click (PC) and view (PV) attribution.

    Element order and count are kept; a missing type gets the placeholder
    type, missing or unparseable numbers become 0, a NULL list stays NULL.
    """
    def one(x: Column) -> Column:
        return F.struct(
            F.coalesce(x["action_type"], F.lit(MISSING_ACTION_TYPE)).alias("action_type"),
            F.coalesce(to_long(x["value"]), F.lit(0).cast("bigint")).alias("value"),
            F.coalesce(to_double(x["1d_click"]), F.lit(0.0)).alias("PC"),
            F.coalesce(to_double(x["1d_view"]), F.lit(0.0)).alias("PV"))
    return F.transform(_col(c), one)


def row_key(campaign_id: Column | str, adset_id: Column | str,
            date_start: Column | str) -> Column:
    """``campaign_adset_yyyy_MM_dd``; the ad set and its underscore are left
    out when it is NULL.  NULL without a campaign or a valid date."""
    day = to_date(_col(date_start))
    key = F.concat_ws("_", _col(campaign_id), _col(adset_id),
                      F.date_format(day, "yyyy_MM_dd"))
    return F.when(_col(campaign_id).isNotNull() & day.isNotNull(), key)


def has_cyrillic(c: Column | str) -> Column:
    """True when any character is in the Cyrillic block."""
    return _col(c).rlike(CYRILLIC_PATTERN)
