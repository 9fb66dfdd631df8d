"""Reusable DataFrame operators: dimensions, signed legs, ledgers, current rows,
data-quality splits, and row positions inside groups."""
