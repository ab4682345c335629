"""DataFrame-to-DataFrame operators: parsing, validation, change semantics, reports."""
