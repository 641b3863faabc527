WITH $catalog_types
SELECT target_table, col_name, type_name, num_precision, num_scale, varchar_len FROM catalog_types
