"""I/O for datasets, folders of JSON files, maintained tables and temporary storage."""
