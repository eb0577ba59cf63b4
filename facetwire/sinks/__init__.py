"""Writers for partition overwrites, TSV directories and upsert tables."""
