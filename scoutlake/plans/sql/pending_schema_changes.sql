SELECT path, data_type, first_run_ts FROM {{evolve_bronze_schema}}
