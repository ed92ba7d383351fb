"""Column expressions used by the operators: code sets, recodes, names, t quantiles."""
