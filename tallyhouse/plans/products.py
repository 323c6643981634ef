"""The 22 data products and their lineage. A product added here is picked up by every job."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from tallyhouse.operators import (
    customers,
    daily_orders,
    lifetime_value,
    staging,
    web_activity,
)
from tallyhouse.operators.policies import MARTS_FOLDER, TWO_MINUTE_TAG
from tallyhouse.plans.code_versions import compute_code_version
from tallyhouse.sources.csv_export import parse_lines
from tallyhouse.sources.schemas import COLUMNS
from tallyhouse.sources.warehouse import Periods


@dataclass(frozen=True)
class Product:
    """The definition of a table or view.

    ``resource_type`` is ``csv_file`` for an export, ``source`` for external data, or ``model`` or
    ``script`` for the output of ``transform``. Models have a refresh policy; scripts do not.
    ``transform`` takes the products in ``reads``, followed by the as-of date if ``dated`` is set.
    ``summarizes`` lists upstream views that the product logically aggregates but does not read.
    """

    name: str
    resource_type: str
    transform: Callable[..., DataFrame] | None = None
    reads: tuple[str, ...] = ()
    summarizes: tuple[str, ...] = ()
    kind: str = "table"
    namespace: str = "analytics"
    folder: str | None = None
    tags: tuple[str, ...] = ()
    dated: bool = False
    clustered_by: tuple[str, ...] = ()
    periods: Periods | None = None

    @property
    def full_name(self) -> str:
        """The qualified name used in the warehouse and the catalog."""
        return f"{self.namespace}.{self.name}"

    @property
    def is_view(self) -> bool:
        """Whether the product is computed on each read rather than materialized."""
        return self.kind == "view"

    @property
    def upstreams(self) -> tuple[str, ...]:
        """The direct upstream dependencies in the lineage."""
        return self.reads + self.summarizes


def _model(
    name: str, transform: Callable[..., DataFrame], *reads: str, **config
) -> Product:
    return Product(name, "model", transform, reads, **config)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


_STAGING_CONFIG = {"kind": "view", "folder": "staging"}
_ENRICHED_CONFIG = {"folder": "staging", "tags": (TWO_MINUTE_TAG,), "dated": True}
_INTERMEDIATE_CONFIG = {"kind": "view", "folder": "intermediate"}
_MART_CONFIG = {"folder": MARTS_FOLDER}

ORDER_VIEWS = ("stg_customers", "stg_orders", "stg_customer_demographics")

_DEFINITIONS = (
    Product("raw_customers", "csv_file"),
    Product("raw_orders", "csv_file", clustered_by=("order_date",)),
    Product("product_catalog", "source", namespace="external"),
    Product("web_events", "source", namespace="external"),
    Product("customer_demographics", "source", namespace="external"),
    _model(
        "stg_customers", staging.stage_customers, "raw_customers", **_STAGING_CONFIG
    ),
    _model("stg_orders", staging.stage_orders, "raw_orders", **_STAGING_CONFIG),
    _model(
        "stg_products", staging.stage_products, "product_catalog", **_STAGING_CONFIG
    ),
    _model("stg_web_events", staging.stage_web_events, "web_events", **_STAGING_CONFIG),
    _model(
        "stg_customer_demographics",
        staging.stage_demographics,
        "customer_demographics",
        **_STAGING_CONFIG,
    ),
    _model(
        "stg_customer_web_activity",
        _identity,
        "enriched_web_sessions",
        **_STAGING_CONFIG,
    ),
    _model(
        "stg_customers_enriched",
        staging.enrich_customers,
        "raw_customers",
        **_ENRICHED_CONFIG,
    ),
    _model(
        "stg_orders_enriched", staging.enrich_orders, "raw_orders", **_ENRICHED_CONFIG
    ),
    _model(
        "int_customer_order_details",
        customers.order_details,
        *ORDER_VIEWS,
        **_INTERMEDIATE_CONFIG,
    ),
    _model(
        "int_order_patterns",
        customers.order_patterns,
        *ORDER_VIEWS,
        summarizes=("int_customer_order_details",),
        **_INTERMEDIATE_CONFIG,
    ),
    _model(
        "int_customer_scoring",
        lifetime_value.score_customers,
        "int_order_patterns",
        **_INTERMEDIATE_CONFIG,
    ),
    _model(
        "customer_orders",
        customers.customer_orders,
        "stg_customers_enriched",
        "stg_orders",
        **_MART_CONFIG,
    ),
    _model(
        "customer_segments",
        customers.customer_segments,
        "customer_orders",
        **_MART_CONFIG,
    ),
    _model(
        "order_summary",
        daily_orders.order_summary,
        "stg_orders_enriched",
        clustered_by=("order_date",),
        periods=("order_date", "year"),
        **_MART_CONFIG,
    ),
    _model(
        "customer_lifetime_value",
        lifetime_value.lifetime_value,
        "int_customer_scoring",
        **_MART_CONFIG,
    ),
    Product(
        "enriched_web_sessions",
        "script",
        web_activity.customer_activity,
        reads=("stg_web_events",),
        namespace="external",
    ),
    Product(
        "customer_scoring_report",
        "script",
        lifetime_value.tier_report,
        reads=("int_customer_scoring",),
    ),
)

PRODUCTS = {product.name: product for product in _DEFINITIONS}
SOURCES = [product.name for product in _DEFINITIONS if product.transform is None]
VIEWS = [product.name for product in _DEFINITIONS if product.is_view]
DERIVED_TABLES = [name for name in PRODUCTS if name not in SOURCES + VIEWS]


def select(**filters: str) -> list[str]:
    """Return the names of the products matching all attribute filters, such as ``kind="table"``."""
    return [
        product.name
        for product in _DEFINITIONS
        if all(
            getattr(product, attribute) == value for attribute, value in filters.items()
        )
    ]


def with_upstreams(names: Iterable[str]) -> set[str]:
    """Return the named products and their transitive dependencies."""
    selected = set(names)
    return selected.union(
        *(with_upstreams(PRODUCTS[name].upstreams) for name in selected)
    )


def stored_upstreams(name: str) -> set[str]:
    """Return the tables that a product reads, directly or through views."""
    tables = set()
    for upstream in PRODUCTS[name].upstreams:
        tables |= (
            stored_upstreams(upstream) if PRODUCTS[upstream].is_view else {upstream}
        )
    return tables


def views_read(name: str) -> set[str]:
    """Return the views that are evaluated when a product is built."""
    views = {view for view in PRODUCTS[name].reads if PRODUCTS[view].is_view}
    return views.union(*map(views_read, views))


@cache
def code_version(product: Product) -> str:
    """Return a hash of the product's own logic or, for a source, of its schema and parser."""
    if product.transform:
        return compute_code_version(product.transform, product.reads)
    return compute_code_version(
        COLUMNS[product.name], product.resource_type == "csv_file" and parse_lines
    )
