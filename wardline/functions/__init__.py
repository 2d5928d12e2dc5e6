"""Column expressions: numbers, missing values, clinical codes and file names."""
