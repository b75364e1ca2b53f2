"""Column expressions for line parsing, logistic regression and evaluation metrics."""
