"""Column expressions: line splitting and validation, vote outcomes, UTC calendar parts and
labelled line formats."""
