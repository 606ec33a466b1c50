"""Vectorized predicates on query-product pairs. Each returns a boolean mask for a whole block of pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearshelf.functions.matrices import to_numeric_array


def above_min_price(queries: pa.Table, items: pa.Table) -> np.ndarray:
    """Match products priced above the query's ``min_price``. Null or NaN on either side never matches."""
    return (
        to_numeric_array(items["price"])
        > to_numeric_array(queries["min_price"])[:, None]
    )


def below_max_price(queries: pa.Table, items: pa.Table) -> np.ndarray:
    """Match products priced below the query's ``max_price``."""
    return (
        to_numeric_array(items["price"])
        < to_numeric_array(queries["max_price"])[:, None]
    )


def in_wanted_category(queries: pa.Table, items: pa.Table) -> np.ndarray:
    """Match products in the query's ``wanted_category``, or all products if it is null."""
    categories = queries["wanted_category"].unique().drop_null()
    query_codes = to_numeric_array(
        pc.index_in(queries["wanted_category"], categories).fill_null(-1)
    )[:, None]
    item_codes = to_numeric_array(
        pc.index_in(items["category"], categories).fill_null(-1)
    )
    return (query_codes == -1) | (query_codes == item_codes)


def higher_row_id(queries: pa.Table, items: pa.Table) -> np.ndarray:
    """Match products whose ``row_id`` exceeds the ``query_id``, so that a self-join emits each pair once."""
    return (
        to_numeric_array(items["row_id"])
        > to_numeric_array(queries["query_id"])[:, None]
    )
