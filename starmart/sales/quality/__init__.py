"""Sales data quality: validation rules, profiling, outliers and star schema integrity."""
