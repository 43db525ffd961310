"""Column expressions: encoding repair, UTC calendar parts, labels and exact sums."""
