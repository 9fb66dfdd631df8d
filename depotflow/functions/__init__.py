"""Column functions: text repair, date keys, codes and decimal rules."""
