"""Input table schemas and model feature names.

IDs are always strings: `004217` and `0004217` are different items, and `12e034` is not a number.
"""

from typing import NamedTuple

SENDS_SCHEMA = "user_id string, item_id string, clicked int, ts timestamp_ntz"
USERS_SCHEMA = "user_id string, age_bucket string"
ITEMS_SCHEMA = "item_id string, category string, price_bucket string"
LOG_LINES_SCHEMA = "file_name string, line_no bigint, line string"
PACKED_LISTS_SCHEMA = "user_id string, recommended_items string"
REQUESTS_SCHEMA = "request_id bigint, user_id string, requested_at timestamp_ntz"
WEIGHTS_SCHEMA = "feature string, weight double"

SEND_COLUMNS = ("user_id", "item_id", "clicked", "ts")
PAIR_KEYS = ("user_id", "item_id")


class Facet(NamedTuple):
    """An item attribute and the names of its user and age affinity statistics and features."""

    attribute: str
    user_statistic: str
    age_statistic: str
    user_feature: str
    age_feature: str
    source: str

    @property
    def code(self) -> str:
        """Name of the catalog column that holds the integer-encoded attribute."""
        return f"{self.attribute}_code"


FACETS = (
    Facet(
        "category",
        "user_category",
        "age_category",
        "user_cat_ctr",
        "age_cat_ctr",
        "cat_source",
    ),
    Facet(
        "price_bucket",
        "user_price",
        "age_price",
        "user_price_ctr",
        "age_price_ctr",
        "price_source",
    ),
)

# Grouping keys for each of the six CTR tables.
STATISTIC_KEYS = {
    "user": ("user_id",),
    "item": ("item_id",),
    "user_category": ("user_id", "category"),
    "user_price": ("user_id", "price_bucket"),
    "age_category": ("age_bucket", "category"),
    "age_price": ("age_bucket", "price_bucket"),
}

INTERCEPT = "intercept"
RATE_FEATURES = (
    "user_ctr",
    "user_imps",
    "item_ctr",
    "item_imps",
    "user_cat_ctr",
    "user_price_ctr",
    "age_cat_ctr",
    "age_price_ctr",
)
# Numeric features that do not require matrix factorisation.
SERVING_FEATURES = (*RATE_FEATURES, "cf_score")
NUMERIC_FEATURES = (*SERVING_FEATURES, "svd_score")
# These attributes are one-hot encoded as features named `<attribute>_<label>`.
USER_ATTRIBUTES = ("age_bucket",)
ITEM_ATTRIBUTES = ("category", "price_bucket")
ATTRIBUTES = (*USER_ATTRIBUTES, *ITEM_ATTRIBUTES)
