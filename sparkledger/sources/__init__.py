"""Sources and sinks: workbook decoding, Parquet and CSV ledger storage."""
