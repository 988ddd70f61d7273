"""DataFrame -> DataFrame operators."""

from keyline.operators.aggregates import (
    MergeableAggregate,
    aggregate_all,
    aggregate_all_python,
    aggregate_by_key,
    aggregate_by_key_python,
    count_by_key,
    count_rows,
    distinct_values,
    fold_all,
    fold_by_key,
    group_records,
    join_values_in_order,
    merge_aggregate,
    merge_records,
    reduce_all,
    reduce_by_key,
)
from keyline.operators.joins import cogroup, group_values, hot_keys, keyed_join, keys_in_all
from keyline.operators.layout import (
    checkpointed,
    coalesce_rows,
    foreach_partition,
    foreach_partition_batches,
    kept,
    repartition_rows,
    saved,
    write_from_partitions,
)
from keyline.operators.ordering import (
    assign_contiguous_slices,
    part_offsets,
    sorted_parts,
    take_first,
    top_k,
    top_k_per_group,
    top_values,
    with_row_index,
)
from keyline.operators.rows import (
    filter_rows,
    flat_map_words,
    flatten_key,
    key_by,
    map_partitions,
    map_partitions_with_index,
    map_rows,
    map_values,
)
from keyline.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters

__all__ = [
    "MergeableAggregate",
    "aggregate_all",
    "aggregate_all_python",
    "aggregate_by_key",
    "aggregate_by_key_python",
    "approx_distinct",
    "approx_quantiles",
    "assign_contiguous_slices",
    "checkpointed",
    "coalesce_rows",
    "cogroup",
    "count_by_key",
    "count_rows",
    "distinct_values",
    "filter_rows",
    "flat_map_words",
    "flatten_key",
    "fold_all",
    "fold_by_key",
    "foreach_partition",
    "foreach_partition_batches",
    "group_records",
    "group_values",
    "heavy_hitters",
    "hot_keys",
    "join_values_in_order",
    "kept",
    "key_by",
    "keyed_join",
    "keys_in_all",
    "map_partitions",
    "map_partitions_with_index",
    "map_rows",
    "map_values",
    "part_offsets",
    "merge_aggregate",
    "merge_records",
    "reduce_all",
    "reduce_by_key",
    "repartition_rows",
    "saved",
    "sorted_parts",
    "take_first",
    "top_k",
    "top_k_per_group",
    "top_values",
    "with_row_index",
    "write_from_partitions",
]
