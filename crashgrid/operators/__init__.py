"""DataFrame operators: spatial tagging, ordinal pairing, ranking, shaping, cleaning."""

from crashgrid.operators.cleaning import (
    cast_columns,
    coerce_float_columns,
    coerce_int_columns,
    drop_columns,
    prefix_shared_columns,
    select_columns,
    since,
    uppercase_columns,
    where_equals,
    where_in,
    where_not_null,
)
from crashgrid.operators.ordinal import ordinal_within, pair_by_ordinal
from crashgrid.operators.ranking import rank_top_k, top_k, top_per_group
from crashgrid.operators.shaping import (
    distinct_labels,
    flow_links,
    hierarchy_totals,
    share_of_total,
    value_range,
)
from crashgrid.operators.spatial import AreaIndex, area_edges, tag_area

__all__ = [
    "AreaIndex", "area_edges", "tag_area",
    "ordinal_within", "pair_by_ordinal",
    "top_k", "rank_top_k", "top_per_group",
    "share_of_total", "value_range", "distinct_labels", "flow_links", "hierarchy_totals",
    "drop_columns", "uppercase_columns", "prefix_shared_columns", "cast_columns",
    "coerce_int_columns", "coerce_float_columns", "since",
    "select_columns", "where_not_null", "where_in", "where_equals",
]
