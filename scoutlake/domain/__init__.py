"""Football domain model: record schema, cleaning rules, score weights, and the silver and gold tables."""
