"""Tests that searching a binary-packed catalog returns the same results as the unpacked catalog."""

import numpy as np
import pyarrow as pa
import pytest

from nearshelf.operators.packed import PackedCosine, pack_catalog, recommend_packed
from nearshelf.operators.search import recommend_exact
from nearshelf.sources.tables import PRODUCTS, SAVED_QUERIES
from tests.support import assert_same_rows, collect_dicts


def test_packed_search_with_overfetch_matches_exact_search(spark, awkward_dir):
    queries = SAVED_QUERIES.load(spark, awkward_dir)
    products = PRODUCTS.load(spark, awkward_dir)
    packed_hits = recommend_packed(queries, pack_catalog(products), k=3, overfetch=2)
    assert_same_rows(
        collect_dicts(packed_hits),
        collect_dicts(recommend_exact(queries, products, k=3, overfetch=2)),
    )


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_packed_slices_decode_to_matrices_and_wrong_dimension_raises(kind):
    matrix = np.arange(12.0).reshape(4, 3)
    metric = PackedCosine("packed", dim=3)
    table = pa.table(
        {
            "row_id": range(4),
            "packed": pa.array([row.tobytes() for row in matrix], kind),
        }
    )
    assert metric.block(table[1:3]).units.tolist() == matrix[1:3].tolist()
    assert (
        metric.block(pa.concat_tables([table[3:], table[:1]])).units.tolist()
        == matrix[[3, 0]].tolist()
    )
    assert metric.block(table[:0]).units.shape == (0, 3)
    with pytest.raises(pa.ArrowInvalid):
        PackedCosine("packed", dim=4).block(table)
