"""DataFrame operators: reports, ingest of decoded workbook rows, file versions."""
