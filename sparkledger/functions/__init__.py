"""Column expressions: period buckets and spreadsheet cell conversions."""
