"""Writers for CSV and Parquet, and a versioned store for related tables."""
