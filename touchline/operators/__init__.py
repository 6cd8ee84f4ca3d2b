"""DataFrame -> DataFrame operators: loading and cleaning, joins, form windows,
statistics, profiling, data quality and model-score comparisons."""
