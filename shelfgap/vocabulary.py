"""Key columns and constants shared by all tables and jobs."""

# A series is one item in one store, with one daily key per sales date. All keys are scoped by tenant.
SERIES_KEY = ["tenant", "store_hk", "item_hk"]
SERIES_DAY_KEY = [*SERIES_KEY, "sales_dt"]
TENANT_DAY_KEY = ["tenant", "sales_dt"]
# Series key columns with the highest cardinality first, which sorts fastest.
SERIES_SORT_COLUMNS = ["store_hk", "item_hk", "tenant"]
# Surrogate key used to partition by series. Aggregations and windows that include it need no further shuffle.
SERIES_CODE = "series_code"

# Results are tagged with their forecast source: the built-in LOESS trend or the external forecast.
LOESS = "loess"
EXTERNAL = "drfe"
SOURCES = (LOESS, EXTERNAL)
SOURCE_SERIES_KEY = [*SERIES_KEY, "source"]
SOURCE_SERIES_DAY_KEY = [*SERIES_DAY_KEY, "source"]
SOURCE_TENANT_DAY_KEY = [*TENANT_DAY_KEY, "source"]

# Alert types and messages. Downstream consumers match on these exact strings.
AVAILABILITY_TYPE = "OnShelfAvailability"
CLEANUP_TYPE = "Inv Cleanup"
LOW_EXPECTED_TYPE = "LowExpectedSales"
PHANTOM_MESSAGE = "Availability (Phantom Inventory/Book Stock Error)"
VOID_MESSAGE = "Availability (Voids)"
SLOW_MESSAGE = "Slow Sales"
LOW_EXPECTED_MESSAGE = "low expected sales"


def source_named(name: str) -> str:
    """Validate a case-insensitive forecast source name and return it in lowercase."""
    if name.lower() not in SOURCES:
        raise ValueError(
            f"unknown forecast source {name!r}; choose one of {', '.join(SOURCES)}"
        )
    return name.lower()
