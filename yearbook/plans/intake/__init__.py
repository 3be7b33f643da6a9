"""Raw feed ingestion: type casting, cleaning, latest-revision selection and CSV import/export."""
