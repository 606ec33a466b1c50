"""Default settings for the recommendation service, used unless a caller overrides them."""

# Search: embedding dimension, result count, over-fetch factor for approximate search, exclusive
# minimum price for recommended products, and the fallback text for requests without a query.
DIM = 384
TOP_K = 10
OVERFETCH = 2
MIN_PRICE = 20.0
DEFAULT_QUERY = "electronics"

# Labels for exact and approximate search in response metadata.
EXACT_LABEL = "v1"
APPROXIMATE_LABEL = "v2"

# Neighbour graph: maximum edges per product, and candidate list sizes for construction and search.
GRAPH_MAX_CONNECTIONS = 32
GRAPH_EF_CONSTRUCTION = 200
GRAPH_EF_SEARCH = 100

# Synthetic catalog: seed, size, categories, price range, and the formats of ids and names.
SEED = 42
CATALOG_SIZE = 500_000
CATEGORIES = ("electronics", "books", "clothing", "home")
PRICE_RANGE = (10.0, 1000.0)
PRODUCT_ID_FORMAT = "prod_%06d"
PRODUCT_NAME_FORMAT = "Product %d"

# Load tests: service names used in logs, the message for a service with no successful requests,
# and the latency percentiles included in reports.
BASELINE_SERVICE = "slow"
EXACT_SERVICE = "optimized-v1"
APPROXIMATE_SERVICE = "optimized-v2"
ALL_FAILED_MESSAGE = "All requests failed"
REPORT_PERCENTILES = (50, 66, 75, 80, 90, 95, 98, 99, 100)

# Similarities are rounded to this many decimals before comparison, so that floating-point noise
# never affects ranking and equal vectors always tie.
DECIMALS = 9
