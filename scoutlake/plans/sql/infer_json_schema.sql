WITH seen AS {{landed_values}}
FROM {{typed_leaves}}
