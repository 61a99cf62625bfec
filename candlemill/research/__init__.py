"""Analysis of stored trades: audits, targets, regime codes, feature screening and performance."""
