"""DataFrame-to-DataFrame operators: parsing, fact rows, counts, reports and checks."""
