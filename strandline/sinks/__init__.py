"""Writers: headerless quality-profile CSV files and the annotation report."""
