"""Column expressions for ad event types, click-through rate and id formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact event type values; case or white-space variants count as neither.
IMPRESSION = "impression"
CLICK = "click"

# Ranking model names.
TOP_PRODUCT = "top_product"
TOP_CTR = "top_ctr"
MODELS = (TOP_PRODUCT, TOP_CTR)

# Id formats: advertisers are 20 characters of A-Z0-9, products 6 characters of a-z0-9.
ADVERTISER_ID_PATTERN = r"^[A-Z0-9]{20}\z"
PRODUCT_ID_PATTERN = r"^[a-z0-9]{6}\z"


def check_model(model: str) -> str:
    """Validate a model name; anything but the two ranking models raises ``ValueError``."""
    if model not in MODELS:
        raise ValueError(f"unknown model {model!r}; use 'top_product' or 'top_ctr'")
    return model


def is_impression(type_col: Column | str = "type") -> Column:
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.coalesce(c == F.lit(IMPRESSION), F.lit(False))


def is_click(type_col: Column | str = "type") -> Column:
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.coalesce(c == F.lit(CLICK), F.lit(False))


def ctr(clicks: Column | str = "clicks", impressions: Column | str = "impressions") -> Column:
    """Unrounded clicks / impressions; null when there are no impressions."""
    c = F.col(clicks) if isinstance(clicks, str) else clicks
    i = F.col(impressions) if isinstance(impressions, str) else impressions
    return F.try_divide(c.cast("double"), i.cast("double"))
