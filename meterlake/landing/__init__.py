"""Load downloaded files into the raw layer: audits, recompression and exactly-once ingestion."""
