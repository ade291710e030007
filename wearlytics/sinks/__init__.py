"""Writers: Parquet with statistics, headerless CSV, per-user exports."""
